"""Builders for test rows, DataFrames and input tables."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from envspark.schemas import AIR, INPUT_TABLES, WEATHER, Feed

NAN = float("nan")
START = datetime(2026, 5, 1)

# These defaults score 76 for planting and 14 for allergy, and set only the best-hour flag.
DEFAULT_MEASURES = {
    **dict.fromkeys(AIR.measures, 20.0),
    "pm2_5": 7.0,
    "ozone": 14.0,
    "temperature_2m": 70.0,
    "relative_humidity_2m": 50.0,
    "precipitation_probability": 10.0,
    "precipitation": 0.0,
    "wind_speed_10m": 6.0,
    "soil_temperature_0cm": 74.0,
    "soil_moisture_0_to_1cm": 0.2,
}


def to_datetime(time: float | datetime) -> datetime:
    """Convert an offset in hours from ``START`` to a datetime. Datetimes are returned unchanged."""
    return time if isinstance(time, datetime) else START + timedelta(hours=time)


def hour_row(feed: Feed, hour=0, run=0, site=1, zone="UTC", **values) -> dict:
    """Build an hourly archive row with favorable default conditions, overridden by ``values``."""
    local_time = (
        to_datetime(hour)
        .replace(tzinfo=UTC)
        .astimezone(ZoneInfo(zone))
        .replace(tzinfo=None)
    )
    keys = {
        "location_id": site,
        "run_at": to_datetime(run),
        "valid_at": to_datetime(hour),
        "date": local_time,
    }
    return {
        **keys,
        **{name: DEFAULT_MEASURES[name] for name in feed.measures},
        **values,
    }


def weather(*when, **values) -> dict:
    return hour_row(WEATHER, *when, **values)


def air_row(*when, **values) -> dict:
    return hour_row(AIR, *when, **values)


def response_row(
    feed: Feed, run=0, site=1, start=0, steps=3, interval=3600, **overrides
) -> dict:
    """Build a valid response row, then apply ``overrides`` to its columns or ``hourly`` fields."""
    start_epoch = int(to_datetime(start).replace(tzinfo=UTC).timestamp())
    hourly = {
        "time_start": start_epoch,
        "time_end": start_epoch + steps * interval,
        "interval_seconds": interval,
        **{name: [DEFAULT_MEASURES[name]] * steps for name in feed.measures},
    }
    row = {
        "location_id": site,
        "run_at": to_datetime(run),
        "landed_at": to_datetime(run) + timedelta(seconds=30),
        "timezone": "UTC",
        "error": None,
        "hourly": {name: overrides.pop(name, value) for name, value in hourly.items()},
    }
    return {**row, **overrides}


def site_row(location_id: int, latitude=40.0, longitude=-80.0, **columns) -> dict:
    return {
        "location_id": location_id,
        "latitude": latitude,
        "longitude": longitude,
        **columns,
    }


def csv_file_row(content: str, feed="weather", run=0, site=1) -> dict:
    return {
        "location_id": site,
        "run_at": to_datetime(run),
        "feed": feed,
        "content": content,
    }


def payload_row(payload_id: int, body: str | None, feed="weather", **columns) -> dict:
    return {
        "payload_id": payload_id,
        "location_id": 1,
        "feed": feed,
        "body": body,
        **columns,
    }


def create_df(spark: SparkSession, rows: list, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from dictionaries or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Append a Parquet file to each given table. Other missing input tables are created empty."""
    for name in {*INPUT_TABLES, *tables}:
        path = folder / f"{name}.parquet"
        if name in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            table = pa.Table.from_pylist(
                tables.get(name, []), to_arrow_schema(INPUT_TABLES[name])
            )
            pq.write_table(
                table, path / f"part-{len(list(path.iterdir())):03d}.parquet"
            )
    return str(folder)
