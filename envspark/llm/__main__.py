"""Run a corpus job over a data folder: ``python -m envspark.llm --help``."""

import sys

from envspark.cli import main
from envspark.llm import jobs

JOBS = [
    jobs.archived_pages,
    jobs.page_texts,
    jobs.toxicity_scores,
    jobs.document_licenses,
    jobs.document_fingerprints,
    jobs.document_duplicates,
    jobs.embedding_duplicates,
    jobs.repeated_passages,
    jobs.sampled_segmentations,
    jobs.packed_pieces,
]

if __name__ == "__main__":
    sys.exit(main(jobs={job.__name__: job for job in JOBS}))
