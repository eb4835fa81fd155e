"""Jobs that process feed extracts staged as CSV files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit

from envspark.functions.expressions import count_nulls, sum_or_zero
from envspark.operators.cleaning import fill_gaps
from envspark.operators.merge import join_feeds
from envspark.operators.scoring import add_scores_and_flags
from envspark.schemas import AIR, RUN_KEYS, RUN_LOCAL_HOUR_KEYS, WEATHER, Feed
from envspark.sinks.files import quarantine, write_csv
from envspark.sources.csv_files import (
    FILE_KEYS,
    cast_cells_to_double,
    parse_header_fields,
    read_cells,
    read_lines,
    filter_rejected_lines,
    find_rejects,
)
from envspark.sources.tables import read_table
from envspark.workspace import (
    checkpoint,
    run_concurrently,
    observe_metrics,
    resolve_output_folder,
    write_scratch_table,
)

log = logging.getLogger(__name__)

MERGED_EXPORT = "merged_hours"
FINAL_EXPORT = "merged_hours_final"


def csv_header_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize every staged file's column names, and flag collisions and unknown columns."""
    catalog = read_table(spark, data_dir, "variable_catalog").select(
        "feed", col("variable").alias("clean_name"), lit(True).alias("is_listed")
    )
    fields = parse_header_fields(read_table(spark, data_dir, "csv_files"))
    is_known = (col("clean_name") == "date") | isnotnull("is_listed")
    return fields.join(catalog, ["feed", "clean_name"], "left").select(
        *fields.columns, is_known.alias("is_known")
    )


def csv_reject_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine each staged file and line that can't be loaded, with its rejection reason."""
    files = read_table(spark, data_dir, "csv_files")
    return quarantine(
        find_rejects(files), resolve_output_folder(spark, output_dir), "csv_lines"
    )


def csv_weather_read(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse hand-edited weather files into typed rows, counting non-numeric cells coerced to null."""
    files = read_table(spark, data_dir, "csv_files")
    null_count = count_nulls(WEATHER.measures)
    raw_df = read_lines(files, WEATHER).withColumn("empty_cells", null_count)
    typed_df = write_scratch_table(cast_cells_to_double(raw_df, WEATHER))
    quarantine(
        filter_rejected_lines(typed_df),
        resolve_output_folder(spark, output_dir),
        "weather_csv_lines",
    )
    coerced_count = null_count - col("empty_cells")
    return typed_df.filter(isnull("reason")).select(
        *RUN_KEYS,
        "line_no",
        "date",
        *WEATHER.measures,
        coerced_count.alias("coerced_cells"),
    )


def csv_air_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean hand-edited air files: deduplicate lines, fill empty cells, then cast to double.

    The cast runs last, so non-numeric text becomes null instead of being filled.
    """
    deduplicated_df = (
        read_cells(read_table(spark, data_dir, "csv_files"), AIR)
        .groupBy(*FILE_KEYS, "date", *AIR.measures)
        .agg(F.min("line_no").alias("line_no"), count("*").alias("copies"))
    )
    filled_df = fill_gaps(
        deduplicated_df, AIR.measures, within=FILE_KEYS, order=["date", "line_no"]
    )
    observed_df, metrics = observe_metrics(
        filled_df, removed=sum_or_zero(col("copies") - 1)
    )
    lines = observed_df.select(*RUN_KEYS, "line_no", "date", *AIR.measures)
    cleaned_df = checkpoint(cast_cells_to_double(lines, AIR))
    log.info("Removed %d duplicate lines", metrics.get["removed"])
    return cleaned_df


def csv_staged_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join both feeds' staged files, add scores and flags, and export each stage as CSV.

    No deduplication or gap filling is applied.
    """
    folder = resolve_output_folder(spark, output_dir)
    files = read_table(spark, data_dir, "csv_files")

    def read_staged_feed(feed: Feed) -> DataFrame:
        return cast_cells_to_double(read_cells(files, feed), feed).drop(
            "feed", "line_no"
        )

    merged_df, _ = run_concurrently(
        spark,
        lambda: checkpoint(
            join_feeds(
                read_staged_feed(WEATHER), read_staged_feed(AIR), RUN_LOCAL_HOUR_KEYS
            )
        ),
        lambda: quarantine(find_rejects(files), folder, "csv_lines"),
    )
    scored_df = add_scores_and_flags(merged_df)
    _, row_count = run_concurrently(
        spark,
        lambda: write_csv(merged_df, folder, MERGED_EXPORT),
        lambda: write_csv(scored_df, folder, FINAL_EXPORT),
    )
    log.info("Exported %d rows to %s", row_count, FINAL_EXPORT)
    return scored_df
