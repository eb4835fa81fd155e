"""Column names and declared schemas of every table that is read or published."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()
VARIANT = VariantType()

# The hourly variables of the two feeds, as named by the forecast service.
WEATHER_MEASURES = (
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation_probability",
    "precipitation",
    "wind_speed_10m",
    "soil_temperature_0cm",
    "soil_moisture_0_to_1cm",
)
POLLUTANTS = (
    "pm10",
    "pm2_5",
    "carbon_monoxide",
    "ozone",
    "nitrogen_dioxide",
    "sulphur_dioxide",
)
SUB_INDICES = (
    "us_aqi_pm2_5",
    "us_aqi_pm10",
    "us_aqi_nitrogen_dioxide",
    "us_aqi_carbon_monoxide",
    "us_aqi_ozone",
    "us_aqi_sulphur_dioxide",
)
POLLENS = (
    "grass_pollen",
    "ragweed_pollen",
    "olive_pollen",
    "mugwort_pollen",
    "birch_pollen",
    "alder_pollen",
)
AIR_MEASURES = (*POLLUTANTS, "us_aqi", *SUB_INDICES, *POLLENS)
MEASURES = (*WEATHER_MEASURES, *AIR_MEASURES)

# Pollen columns in the order they are summed in the allergy score and listed in the fact table.
SCORED_POLLENS = (
    "grass_pollen",
    "ragweed_pollen",
    "birch_pollen",
    "alder_pollen",
    "mugwort_pollen",
    "olive_pollen",
)

# The derived columns of the published table.
SCORES = ("planting_readiness", "allergy_risk")
FLAGS = (
    "high_wind_flag",
    "rain_expected_flag",
    "soil_too_wet_flag",
    "poor_air_quality_flag",
    "high_pollen_flag",
    "heat_stress_flag",
    "respiratory_risk_flag",
    "best_overall_day_flag",
)

# Flags derived from a single feed, and the one flag that depends on both.
WEATHER_FLAGS = (
    "high_wind_flag",
    "rain_expected_flag",
    "soil_too_wet_flag",
    "heat_stress_flag",
)
AIR_FLAGS = ("poor_air_quality_flag", "high_pollen_flag", "respiratory_risk_flag")
BEST_FLAG = "best_overall_day_flag"

# A run is one extraction of both feeds for one site. `valid_at` is the forecast hour in UTC and
# `date` is the same hour in the site's local time.
RUN_KEYS = ["location_id", "run_at"]
RUN_HOUR_KEYS = [*RUN_KEYS, "valid_at"]
RUN_LOCAL_HOUR_KEYS = [*RUN_KEYS, "date"]
SITE_HOUR_KEYS = ["location_id", "valid_at"]
SITE_DAY_KEYS = ["location_id", "local_day"]

# A run requests its own date and the next seven days. The air feed has a fixed end date.
FORECAST_DAYS = 7
AIR_FEED_LAST_DAY = date(2026, 6, 5)


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def extend_schema(schema: StructType, **column_types: DataType) -> StructType:
    """Return a new schema with the given columns appended."""
    return StructType([*schema, *build_schema(**column_types)])


def columns_of_type(names: Iterable[str], data_type: DataType) -> dict[str, DataType]:
    """Map each column name to the same type, for unpacking into :func:`build_schema`."""
    return dict.fromkeys(names, data_type)


@dataclass(frozen=True)
class Feed:
    """One of the forecast service's two hourly feeds."""

    name: str
    measures: tuple[str, ...]
    export_name: str

    @property
    def hours_table(self) -> str:
        return f"{self.name}_hours"

    @property
    def responses_table(self) -> str:
        return f"{self.name}_responses"

    @property
    def hours_schema(self) -> StructType:
        """Schema with one row per run and hour."""
        return build_schema(
            location_id=BIGINT,
            **columns_of_type(("run_at", "valid_at", "date"), TIMESTAMP),
            **columns_of_type(self.measures, DOUBLE),
        )

    @property
    def responses_schema(self) -> StructType:
        """Schema with one row per run: a time range in epoch seconds and one array per measure."""
        return build_schema(
            location_id=BIGINT,
            run_at=TIMESTAMP,
            landed_at=TIMESTAMP,
            timezone=STRING,
            error=STRING,
            hourly=build_schema(
                time_start=BIGINT,
                time_end=BIGINT,
                interval_seconds=INT,
                **columns_of_type(self.measures, ArrayType(DOUBLE)),
            ),
        )


WEATHER = Feed("weather", WEATHER_MEASURES, export_name="weather_soil")
AIR = Feed("air", AIR_MEASURES, export_name="air_quality_pollen")
FEEDS = (WEATHER, AIR)

INPUT_TABLES = {
    **{feed.hours_table: feed.hours_schema for feed in FEEDS},
    **{feed.responses_table: feed.responses_schema for feed in FEEDS},
    "csv_files": build_schema(
        location_id=BIGINT, run_at=TIMESTAMP, feed=STRING, content=STRING
    ),
    "api_payloads": build_schema(
        payload_id=BIGINT,
        location_id=BIGINT,
        extracted_at=TIMESTAMP,
        feed=STRING,
        body=STRING,
    ),
    "locations": build_schema(
        location_id=BIGINT,
        location_name=STRING,
        **columns_of_type(("latitude", "longitude", "elevation"), DOUBLE),
        timezone=STRING,
    ),
    "site_registrations": build_schema(location_id=BIGINT, registered_at=TIMESTAMP),
    "late_hours": build_schema(
        location_id=BIGINT,
        run_at=TIMESTAMP,
        feed=STRING,
        **columns_of_type(("first_date", "last_date", "arrived_at"), TIMESTAMP),
    ),
    "variable_catalog": build_schema(
        **columns_of_type(("variable", "feed", "unit", "description"), STRING),
        **columns_of_type(("min_value", "max_value"), DOUBLE),
    ),
}

# The wide hourly schema, shared by the job's result, its CSV export and the staging table.
SCORED_HOURS_SCHEMA = build_schema(
    location_id=BIGINT,
    run_at=TIMESTAMP,
    date=TIMESTAMP,
    **columns_of_type((*MEASURES, *SCORES), DOUBLE),
    **columns_of_type(FLAGS, INT),
)

STAGING = "staging_environmental_raw"
DIM_DATETIME = "dim_datetime"
DIM_LOCATION = "dim_environmental_factors"
FACT = "fact_environmental_conditions"

STAR_TABLES = {
    STAGING: SCORED_HOURS_SCHEMA,
    DIM_DATETIME: build_schema(
        datetime_id=BIGINT,
        timestamp_local=TIMESTAMP,
        **columns_of_type(("year", "month", "day", "hour"), INT),
        weekday=STRING,
    ),
    DIM_LOCATION: build_schema(
        env_id=BIGINT,
        location_id=BIGINT,
        latitude=DOUBLE,
        longitude=DOUBLE,
        location_name=STRING,
    ),
    FACT: build_schema(
        **columns_of_type(("fact_id", "datetime_id", "env_id"), BIGINT),
        run_at=TIMESTAMP,
        temperature_2m=DOUBLE,
        wind_speed_10m=DOUBLE,
        precipitation_probability=DOUBLE,
        soil_temperature_0cm=DOUBLE,
        soil_moisture_0_to_1cm=DOUBLE,
        pm25=DOUBLE,
        ozone=DOUBLE,
        us_aqi=INT,
        **columns_of_type((*SCORED_POLLENS, *SCORES), DOUBLE),
        **columns_of_type(FLAGS, BOOLEAN),
    ),
}

# The partition column added to the rebuilt fact table: the Monday of the local date's week.
FACT_WEEK = "local_week"

# Maps each foreign key column of the fact table to the dimension it references.
FOREIGN_KEYS = {"datetime_id": DIM_DATETIME, "env_id": DIM_LOCATION}

# The log of raw response bodies, each parsed into queryable JSON.
PAYLOAD_LOG_SCHEMA = build_schema(
    id=BIGINT,
    payload_id=BIGINT,
    extracted_at=TIMESTAMP,
    some_value=STRING,
    nested_value=VARIANT,
)

# The two latest AQI values per site and hour, and the alert derived from them.
AIR_ALERT_STATE_SCHEMA = build_schema(
    location_id=BIGINT,
    valid_at=TIMESTAMP,
    alert=STRING,
    run_at=TIMESTAMP,
    us_aqi=DOUBLE,
    previous_run_at=TIMESTAMP,
    previous_us_aqi=DOUBLE,
)
