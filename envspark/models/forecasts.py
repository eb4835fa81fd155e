"""Forecast imputation and correction models, trained only on hours before a cutoff."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    greatest,
    isnotnull,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from envspark.functions.clock import timestamp
from envspark.functions.expressions import null_if_any_missing
from envspark.functions.scores import DEFAULT_RULES
from envspark.models.features import (
    impute_zero_sql,
    build_measure_features,
    build_interaction_features,
    build_time_of_day_features,
)
from envspark.models.learning import ModelSpec
from envspark.operators.latest import get_superseded_forecasts, label_rain_forecasts
from envspark.plans.inputs import read_current_hours
from envspark.schemas import AIR, RUN_HOUR_KEYS, SITE_HOUR_KEYS, WEATHER
from envspark.sinks.files import quarantine, write_parquet
from envspark.sources.responses import extract_hours, find_invalid_responses
from envspark.sources.tables import read_responses, read_split_hours
from envspark.workspace import checkpoint, run_concurrently, resolve_output_folder

TRAIN_BEFORE = datetime(2026, 5, 15)
MIN_POINTS_PER_LINE = 3

# Bare soil temperature tracks air temperature, plus a diurnal solar cycle damped by rain clouds.
SOIL_TEMPERATURE = ModelSpec(
    name="soil_temperature",
    features={
        **build_measure_features(
            measure for measure in WEATHER.measures if measure != "soil_temperature_0cm"
        ),
        **build_time_of_day_features(),
        **build_interaction_features(
            "rain_chance",
            impute_zero_sql("precipitation_probability"),
            build_time_of_day_features(),
        ),
    },
    label="soil_temperature_0cm",
    output="predicted",
    is_classifier=False,
)

POOR_AIR = ModelSpec(
    name="poor_air",
    features={
        **build_measure_features(WEATHER.measures),
        **build_time_of_day_features(),
    },
    label="label",
    output="probability",
    is_classifier=True,
)

# Rain forecast skill declines with lead time and levels off after about a week.
_LEAD_DAYS = "least(lead_hours / 24, 8)"
_RAIN_FEATURES = {
    "stated_chance": "raw_probability",
    "stated_log_odds": "ln((raw_probability + 0.01) / (1.01 - raw_probability))",
    "expects_rain": "IF(precipitation > 0, 1, 0)",
}
RAIN_PROBABILITY = ModelSpec(
    name="rain_probability",
    features={
        **_RAIN_FEATURES,
        "lead_days": _LEAD_DAYS,
        **build_interaction_features("lead", _LEAD_DAYS, _RAIN_FEATURES),
        **build_measure_features(
            ("relative_humidity_2m", "precipitation", "soil_moisture_0_to_1cm")
        ),
    },
    label="label",
    output="probability",
    is_classifier=True,
)


def soil_temperature_model(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = TRAIN_BEFORE,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a soil temperature model on the other weather measures and score the holdout hours."""
    hourly_df = read_current_hours(spark, data_dir, WEATHER).filter(
        isnotnull("temperature_2m")
    )
    actual = col("soil_temperature_0cm")
    is_training = actual.isNotNull() & _is_before(train_before)
    scored = _train_and_score_holdout(
        SOIL_TEMPERATURE, hourly_df, is_training, output_dir
    )
    return scored.select(*SITE_HOUR_KEYS, actual.alias("actual"), "predicted")


def soil_gap_repair(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = TRAIN_BEFORE,
    output_dir: str | None = None,
) -> DataFrame:
    """Impute missing soil temperatures in landed responses and compute planting readiness.

    The imputation model is trained on the archive only, then saved. ``value_source`` is 'feed',
    'model', or 'none' if the air temperature is also missing.
    """
    resolved_dir = resolve_output_folder(spark, output_dir)
    responses = read_responses(spark, data_dir, WEATHER)
    history_df = read_current_hours(spark, data_dir, WEATHER).filter(
        _is_before(train_before)
    )
    train_df = history_df.dropna(subset=["temperature_2m", SOIL_TEMPERATURE.label])
    model, _ = run_concurrently(
        spark,
        lambda: SOIL_TEMPERATURE.train(checkpoint(train_df), resolved_dir),
        lambda: quarantine(
            find_invalid_responses(responses, WEATHER),
            resolved_dir,
            WEATHER.responses_table,
        ),
    )
    value_source = when(isnotnull("actual"), "feed").when(
        isnotnull("predicted"), "model"
    )
    return (
        SOIL_TEMPERATURE.score(model, extract_hours(responses, WEATHER))
        .withColumnRenamed(SOIL_TEMPERATURE.label, "actual")
        .withColumn(
            "predicted", null_if_any_missing(["temperature_2m"], col("predicted"))
        )
        .withColumn(SOIL_TEMPERATURE.label, coalesce("actual", "predicted"))
        .select(
            *RUN_HOUR_KEYS,
            "actual",
            "predicted",
            SOIL_TEMPERATURE.label,
            value_source.otherwise("none").alias("value_source"),
            DEFAULT_RULES.planting_readiness().alias("planting_readiness"),
        )
    )


def poor_air_model(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = TRAIN_BEFORE,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict poor air quality probability from weather alone, to cover gaps in the air feed."""
    label = DEFAULT_RULES.raises("poor_air_quality_flag").cast("int").alias("label")
    labels = read_current_hours(spark, data_dir, AIR).select(*SITE_HOUR_KEYS, label)
    is_training = _is_before(train_before)
    hourly_df = (
        read_current_hours(spark, data_dir, WEATHER)
        .join(labels, SITE_HOUR_KEYS, "left")
        .filter(isnotnull("label") | ~is_training)
    )
    scored = _train_and_score_holdout(POOR_AIR, hourly_df, is_training, output_dir)
    return scored.select(*SITE_HOUR_KEYS, "label", "probability")


def rain_probability_model(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = TRAIN_BEFORE,
    output_dir: str | None = None,
) -> DataFrame:
    """Recalibrate early rain probabilities against the final forecast, adjusting for lead time."""
    labelled_df = label_rain_forecasts(read_split_hours(spark, data_dir, WEATHER))
    scored = _train_and_score_holdout(
        RAIN_PROBABILITY, labelled_df, _is_before(train_before), output_dir
    )
    return scored.select(*RUN_HOUR_KEYS, "label", "raw_probability", "probability")


def temperature_bias_by_site(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a per-site linear regression of temperature error on lead time in hours.

    The least-squares fit is computed from aggregates, so no task has to hold all of a site's rows.
    """
    x = col("lead_hours")
    y = col("temperature_2m") - col("final_temperature_2m")
    can_fit = (count("*") >= MIN_POINTS_PER_LINE) & (F.min(x) < F.max(x))
    slope = when(can_fit, try_divide(covar_pop(x, y), var_pop(x)))
    residual_variance = greatest(var_pop(y) - slope * covar_pop(x, y), lit(0))
    bias_df = (
        get_superseded_forecasts(
            read_split_hours(spark, data_dir, WEATHER), ["temperature_2m"]
        )
        .filter(y.isNotNull())
        .groupBy("location_id")
        .agg(
            count("*").alias("point_count"),
            (avg(y) - slope * avg(x)).alias("intercept"),
            slope.alias("slope"),
            sqrt(avg(y * y)).alias("rmse_before"),
            when(can_fit, sqrt(residual_variance)).alias("rmse_after"),
        )
    )
    return write_parquet(
        bias_df, resolve_output_folder(spark, output_dir), "temperature_bias"
    )


def _is_before(cutoff: datetime) -> Column:
    return col("valid_at") < timestamp(cutoff)


def _train_and_score_holdout(
    spec: ModelSpec, df: DataFrame, is_training: Column, output_dir: str | None
) -> DataFrame:
    """Train on the rows matching ``is_training`` and score the holdout rows."""
    checkpointed = checkpoint(df)
    model = spec.train(
        checkpointed.filter(is_training),
        resolve_output_folder(df.sparkSession, output_dir),
    )
    return spec.score(model, checkpointed.filter(~is_training))
