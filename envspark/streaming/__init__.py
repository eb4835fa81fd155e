"""Structured Streaming jobs that process input table files as they arrive.

Late data is always accepted, so watermarks can't evict state and Spark's state store would grow
without bound. Per-run and per-hour state is therefore kept in tables. Each micro-batch appends
only its own changes, and reads back at most the runs that it shares with earlier batches.

Restarting a job with the same ``output_dir`` resumes it from its checkpoint.
"""
