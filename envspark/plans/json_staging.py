"""Jobs that parse, stage and validate raw JSON payloads."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    explode,
    isnotnull,
    isnull,
    lit,
    map_keys,
    map_values,
    size,
    struct,
    to_json,
    to_variant_object,
    try_element_at,
    when,
)

from envspark.functions import variant
from envspark.functions.expressions import sum_or_zero
from envspark.operators.cleaning import clean_hours
from envspark.operators.merge import join_feeds, merge_and_score_hours
from envspark.operators.reshape import union_all
from envspark.operators.scoring import add_scores_and_flags
from envspark.plans.inputs import read_archived_feeds
from envspark.schemas import (
    AIR,
    FEEDS,
    RUN_KEYS,
    RUN_LOCAL_HOUR_KEYS,
    SCORED_HOURS_SCHEMA,
    SCORES,
    STAGING,
    WEATHER,
    Feed,
)
from envspark.sinks import catalog
from envspark.sinks.files import quarantine, write_parquet
from envspark.sources import payloads
from envspark.sources.tables import read_payloads, read_table
from envspark.workspace import (
    run_concurrently,
    resolve_output_folder,
    write_scratch_table,
)

log = logging.getLogger(__name__)

RAW_STAGING_TABLE = f"weather_raw.{STAGING}"
TYPED_AIR_MEASURES = ("us_aqi", "pm2_5")


def json_weather_us_units(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse JSON weather payloads into hourly rows in Fahrenheit, miles per hour and inches."""
    parsed_df = payloads.parse_payloads(
        read_payloads(spark, data_dir, WEATHER), WEATHER
    )
    numeric_df = write_scratch_table(payloads.with_numeric_arrays(parsed_df, WEATHER))
    rejected_df = numeric_df.filter(isnotnull("reason")).select(
        "payload_id", "location_id", "reason"
    )
    quarantine(
        rejected_df, resolve_output_folder(spark, output_dir), "weather_payloads"
    )
    return payloads.explode_typed_hours(numeric_df, WEATHER, keep=payloads.ENTRY_KEYS)


def json_forecast_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the merged, scored and cleaned hourly table from the raw payload log.

    A run is keyed by site and extraction time, and uses the latest valid payload of each feed.
    All other payloads are quarantined with a reason, including those whose run is missing a feed.
    """
    payloads_by_feed = _replay_payloads(
        spark, data_dir, resolve_output_folder(spark, output_dir)
    )
    return clean_hours(
        *(payloads.to_archive_hours(payloads_by_feed[feed], feed) for feed in FEEDS)
    )


def staging_raw_data_migration(
    spark: SparkSession,
    data_dir: str,
    table: str = RAW_STAGING_TABLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Add a raw JSON column to the merged staging table and append runs from the payload log.

    If the table isn't in the output folder yet, it is first loaded from the archive; those rows
    have a null ``raw_data``. Appended rows store both feeds' original values in that column.
    Previously appended runs are skipped.
    """
    folder = resolve_output_folder(spark, output_dir)
    if not catalog.is_stored_in(spark, table, folder):
        catalog.replace_table(
            merge_and_score_hours(*read_archived_feeds(spark, data_dir)), table, folder
        )
    if "raw_data" not in spark.table(table).columns:
        spark.sql(f"ALTER TABLE {table} ADD COLUMN raw_data VARIANT")

    payloads_by_feed = _replay_payloads(spark, data_dir, folder)
    with_raw_data_df = spark.table(table).filter(isnotnull("raw_data"))
    loaded_runs_df = write_scratch_table(with_raw_data_df.select(*RUN_KEYS).distinct())

    def get_new_hours(feed: Feed) -> DataFrame:
        new_runs_df = payloads_by_feed[feed].join(loaded_runs_df, RUN_KEYS, "left_anti")
        hourly_df = payloads.to_archive_hours(new_runs_df, feed, keep_raw=True)
        return hourly_df.withColumnRenamed("raw_data", feed.name).drop("valid_at")

    scored_df = add_scores_and_flags(
        join_feeds(*map(get_new_hours, FEEDS), RUN_LOCAL_HOUR_KEYS)
    )
    raw_data = to_variant_object(struct(*(feed.name for feed in FEEDS)))
    scored_df.select(*SCORED_HOURS_SCHEMA.names, raw_data).write.insertInto(table)

    def extract_raw_number(path: str) -> Column:
        return variant.number(variant.get_variant_field("raw_data", path))

    def count_keys(feed: Feed) -> Column:
        entries = variant.get_variant_field(
            "raw_data", feed.name, "map<string, variant>"
        )
        return array_size(map_keys(entries)).alias(f"{feed.name}_keys")

    return spark.table(table).select(
        *RUN_LOCAL_HOUR_KEYS,
        "temperature_2m",
        *SCORES,
        extract_raw_number("weather.temperature_2m").alias("raw_temperature"),
        extract_raw_number("air.us_aqi").alias("raw_us_aqi"),
        *map(count_keys, FEEDS),
    )


def _replay_payloads(
    spark: SparkSession, data_dir: str, folder: str
) -> dict[Feed, DataFrame]:
    """Return one payload per feed for each run present in both feeds, and quarantine the rest."""

    def validate_payloads(feed: Feed) -> DataFrame:
        parsed_df = write_scratch_table(
            payloads.to_runs(read_payloads(spark, data_dir, feed), feed)
        )
        return payloads.mark_superseded_payloads(parsed_df)

    validation_df = union_all(
        run_concurrently(spark, *(partial(validate_payloads, feed) for feed in FEEDS))
    )
    valid_df = validation_df.filter(isnull("reason"))
    complete_runs_df = write_scratch_table(
        valid_df.groupBy(*RUN_KEYS).count().filter(col("count") == len(FEEDS))
    )
    unknown_feed_df = read_payloads(spark, data_dir).filter(
        ~col("feed").isin(WEATHER.name, AIR.name)
    )
    rejected_dfs = (
        validation_df.filter(isnotnull("reason")),
        valid_df.join(complete_runs_df, RUN_KEYS, "left_anti").withColumn(
            "reason", lit("no_other_feed")
        ),
        unknown_feed_df.withColumns(
            {"run_at": col("extracted_at"), "reason": lit("unknown_feed")}
        ),
    )
    quarantine_df = union_all(
        df.select("payload_id", "feed", *RUN_KEYS, "reason") for df in rejected_dfs
    )
    reason_counts = (
        quarantine(quarantine_df, folder, "unused_payloads")
        .groupBy("reason")
        .count()
        .collect()
    )
    log.info("Payloads set aside, by reason: %s", dict(sorted(reason_counts)))
    accepted_df = valid_df.join(complete_runs_df, RUN_KEYS, "left_semi")
    return {feed: accepted_df.filter(col("feed") == feed.name) for feed in FEEDS}


def staging_with_raw_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage air readings from JSON payloads, keeping each hour's raw values as queryable JSON."""
    air_df = read_payloads(spark, data_dir, AIR)
    typed_cols = {
        name: variant.number(variant.get_variant_field("raw_data", name))
        for name in TYPED_AIR_MEASURES
    }
    hourly_df = payloads.explode_raw_hours(air_df).withColumns(typed_cols)
    staged_df = write_parquet(
        hourly_df, resolve_output_folder(spark, output_dir), "staging_air_raw"
    )

    # Casting to string turns JSON nulls into SQL nulls and leaves all other values non-null.
    entries = map_values(col("raw_data").cast("map<string, string>"))
    return staged_df.withColumn("entries", entries).select(
        *payloads.ENTRY_KEYS,
        *TYPED_AIR_MEASURES,
        size("entries").alias("raw_keys"),
        size(F.filter("entries", isnull)).alias("raw_nulls"),
        to_json("raw_data").alias("raw_data"),
    )


def json_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift from the variable catalog: missing variables, array lengths and units."""
    join_keys = ["feed", "variable"]
    observed_df = write_scratch_table(
        _summarize_payload_variables(read_payloads(spark, data_dir))
    )
    # Every counted payload contains 'time', so that variable's rows give the total per feed.
    is_time = col("variable") == "time"
    totals_df = (
        observed_df.filter(is_time)
        .groupBy("feed")
        .agg(F.sum("payloads").alias("total"))
    )
    catalog_df = read_table(spark, data_dir, "variable_catalog").select(
        *join_keys, "unit"
    )

    delivered_count = sum_or_zero("payloads")
    has_unit_mismatch = isnotnull("unit") & ~equal_null("sent_unit", "unit")
    return (
        observed_df.filter(~is_time)
        .join(catalog_df, join_keys, "full")
        .join(totals_df, "feed", "left")
        .groupBy(*join_keys)
        .agg(
            (count("unit") > 0).alias("in_catalog"),
            delivered_count.alias("delivered"),
            (coalesce(F.max("total"), lit(0)) - delivered_count).alias("absent"),
            sum_or_zero("uneven").alias("wrong_length"),
            sum_or_zero(when(has_unit_mismatch, col("payloads"))).alias("other_unit"),
            sum_or_zero("texts").alias("text_entries"),
        )
    )


def _summarize_payload_variables(payloads_df: DataFrame) -> DataFrame:
    """Count payloads, array length mismatches and string entries per feed, variable and unit."""
    return (
        payloads.with_hourly_arrays(payloads_df)
        .withColumn("hour_count", array_size("lists.time"))
        .filter(isnotnull("hour_count"))
        .select(
            "feed", "units", "hour_count", explode("lists").alias("variable", "entries")
        )
        .groupBy(
            "feed", "variable", try_element_at("units", "variable").alias("sent_unit")
        )
        .agg(
            count("*").alias("payloads"),
            count_if(size("entries") != col("hour_count")).alias("uneven"),
            F.sum(size(F.filter("entries", variant.is_text))).alias("texts"),
        )
    )
