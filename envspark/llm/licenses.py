"""Detect license notices in text using only built-in Spark functions.

MinHash LSH over sliding windows retrieves candidate templates. Each candidate is then verified by
computing the exact containment of its shingles in the passage around the window. Band keys are
looked up in a broadcast index, so only candidate passages are shuffled.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    expr,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    reverse,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from envspark.functions.expressions import with_optimizer_barrier
from envspark.llm.license_notices import NOTICES

# Maximum number of template words per broadcast index. Additional templates require extra passes.
_INDEXED_WORDS = 50_000

_MATCH_TYPE = "struct<license string, containment double, shingles int, first_word long, last_word long>"


@dataclass(frozen=True)
class BandingConfig:
    """Sliding window and LSH banding parameters.

    A window holds ``window`` shingles of ``words`` words each and starts every ``stride`` words.
    The number of bands, each with ``band_size`` MinHash values, keeps the false negative rate below
    ``miss`` for a template fully contained in a window, even a single-shingle one. Longer templates
    overlap more and span several windows, so their false negative rate is much lower.
    """

    words: int = 3
    window: int = 8
    stride: int = 6
    band_size: int = 1
    miss: float = 1e-4

    @property
    def bands(self) -> int:
        collision_prob = self.window**-self.band_size
        return math.ceil(math.log(self.miss) / math.log1p(-collision_prob))


def scan_licenses(
    documents: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    min_containment: float = 0.8,
    *,
    banding: BandingConfig = BandingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per id with its sorted ``licenses`` and the supporting ``matches``.

    ``notices`` maps each license to its templates, each of which must have at least one shingle.
    Words are lowercased alphanumeric runs. A match contains the ``license``, its ``containment``,
    the number of matched ``shingles``, and the zero-based ``first_word`` and ``last_word`` offsets.
    The best passage for each template is reported, unless a better match overlaps most of it.

    Null, empty and too-short texts have no licenses. Rows with the same id, including a null id,
    are treated as one document. Other columns are ignored. Empty input returns an empty result.
    """
    doc_id = col(id_column).alias("id")
    texts = documents.select(
        doc_id, with_optimizer_barrier(words=_extract_words(text_column))
    )
    match_dfs = [
        _verify_matches(
            _find_candidate_passages(texts, templates, banding),
            templates,
            banding,
            min_containment,
        )
        for templates in _batch_templates(documents.sparkSession, notices, banding)
    ]
    all_ids = documents.select(doc_id, lit(None).cast(_MATCH_TYPE).alias("match"))
    return (
        reduce(DataFrame.union, match_dfs, all_ids)
        .groupBy("id")
        .agg(sort_array(collect_set("match")).alias("all"))
        .select(
            "id",
            F.filter("all", lambda match: ~_has_better_match(match)).alias("matches"),
        )
        .select(
            col("id").alias(id_column),
            array_distinct("matches.license").alias("licenses"),
            "matches",
        )
    )


def _batch_templates(
    spark: SparkSession, notices: Mapping[str, Sequence[str]], banding: BandingConfig
) -> Iterator[DataFrame]:
    """Yield numbered templates and their ``words`` in batches small enough to broadcast."""
    batches, remaining_words = [], 0
    for license_id, texts in notices.items():
        for text in texts:
            word_count = len(re.findall(r"[^\W_]+", text))
            if not banding.words <= word_count <= _INDEXED_WORDS:
                raise ValueError(
                    f"{license_id}: a template of {word_count} words can't be indexed"
                )
            if word_count > remaining_words:
                batches.append([])
                remaining_words = _INDEXED_WORDS
            batches[-1].append(
                {"template": len(batches[-1]), "license": license_id, "text": text}
            )
            remaining_words -= word_count
    schema = "array<struct<template: int, license: string, text: string>>"
    for templates in batches:
        df = spark.range(1, numPartitions=1)
        df = df.select(inline(from_json(lit(json.dumps(templates)), schema)))
        yield df.select(
            "template", "license", with_optimizer_barrier(words=_extract_words("text"))
        )


def _find_candidate_passages(
    texts: DataFrame, templates: DataFrame, banding: BandingConfig
) -> DataFrame:
    """Return passages that share a band key with a template, with their word offset in ``before``."""
    index = (
        _explode_band_keys(templates, banding, stride=1)
        .select("key", "template", F.size("words").alias("length"))
        .distinct()
    )
    # Windows that start in the same template-length region share a passage. It is padded on both
    # sides to cover any occurrence of the template that overlaps those windows.
    length = col("length")
    region_start = col("start") - col("start") % length
    passage_start = greatest(region_start - length - banding.window, lit(0))
    passage = F.slice("words", passage_start + 1, 3 * (length + banding.window))
    return (
        _explode_band_keys(texts, banding, banding.stride)
        .join(broadcast(index), "key")
        .select(
            "id", "template", passage_start.alias("before"), passage.alias("passage")
        )
        .distinct()
    )


def _explode_band_keys(
    rows: DataFrame, banding: BandingConfig, stride: int
) -> DataFrame:
    """Explode to one row per window and band, adding the window ``start`` and the band ``key``."""
    num_shingles = F.size("words") - banding.words + 1
    last_start = greatest(num_shingles - banding.window + stride - 1, lit(0))
    starts = when(num_shingles > 0, sequence(lit(0), last_start, lit(stride)))

    def hash_shingle(offset: int) -> Column:
        """Hash the shingle at ``offset`` in the window, clamped to the text's last shingle."""
        first_word = least(col("start") + offset, col("last"))
        return xxhash64(*(get("words", first_word + i) for i in range(banding.words)))

    def compute_minhash(band_row: int) -> Column:
        seed = xxhash64(col("band") * banding.band_size + band_row)
        return least(*(xxhash64(col(name).bitwiseXOR(seed)) for name in hashes))

    hashes = {
        f"shingle_{offset}": hash_shingle(offset) for offset in range(banding.window)
    }
    return (
        rows.withColumn("last", num_shingles - 1)
        .withColumn("start", explode(starts))
        .select("*", with_optimizer_barrier(**hashes))
        .withColumn("band", explode(lit(list(range(banding.bands)))))
        .withColumn("key", xxhash64(*map(compute_minhash, range(banding.band_size))))
        .select(*rows.columns, "start", "key")
    )


def _verify_matches(
    passages: DataFrame,
    templates: DataFrame,
    banding: BandingConfig,
    min_containment: float,
) -> DataFrame:
    """Return the best ``match`` per id and template that meets ``min_containment``."""
    template_shingles = array_distinct(_build_shingles("words", banding.words))
    shingled_templates = templates.select(
        "template", "license", template_shingles.alias("wanted")
    )
    hits = transform("seen", lambda shingle: array_contains("wanted", shingle))
    last_hit_from_end = array_position(reverse("hits"), True)
    match = struct(
        "license",
        (col("shingles") / F.size("wanted")).alias("containment"),
        "shingles",
        (col("before") + array_position("hits", True) - 1).alias("first_word"),
        (col("before") + F.size("hits") - last_hit_from_end + banding.words - 1).alias(
            "last_word"
        ),
    )
    sort_key = struct(
        -col("shingles"), expr("match.last_word - match.first_word"), "match"
    )
    return (
        passages.select(
            "*", with_optimizer_barrier(seen=_build_shingles("passage", banding.words))
        )
        .join(broadcast(shingled_templates), "template")
        .withColumn("shingles", F.size(array_intersect("wanted", "seen")))
        .filter(col("shingles") / F.size("wanted") >= min_containment)
        .withColumn("hits", hits)
        .withColumn("match", match)
        .groupBy("id", "template")
        .agg(F.min(sort_key).match.alias("match"))
        .drop("template")
    )


def _has_better_match(match: Column) -> Column:
    """Check whether a higher-scoring match in the ``all`` column overlaps most of ``match``.

    Notices for two versions of a license differ by only a word or two, so both have high containment.
    """

    def score_match(candidate: Column) -> Column:
        return candidate.shingles * candidate.containment

    def supersedes_match(other: Column) -> Column:
        end = least(match.last_word, other.last_word)
        overlap = end - greatest(match.first_word, other.first_word)
        return (2 * overlap > match.last_word - match.first_word) & (
            score_match(other) > score_match(match)
        )

    return exists("all", supersedes_match)


def _extract_words(text: str) -> Column:
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{N}]+"), 0)


def _build_shingles(words: str, size: int) -> Column:
    starts = sequence(lit(1), F.size(words) - size + 1)
    return transform(starts, lambda start: array_join(F.slice(words, start, size), " "))
