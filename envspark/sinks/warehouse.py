"""Rebuild the star schema as catalog tables."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from envspark.errors import LoadCheckError
from envspark.functions.clock import week_of
from envspark.operators import star
from envspark.operators.keys import with_key_by_file_position, with_file_position
from envspark.operators.reshape import aggregate_columns, union_all
from envspark.reporting import format_table
from envspark.schemas import (
    DIM_DATETIME,
    DIM_LOCATION,
    FACT,
    FACT_WEEK,
    FOREIGN_KEYS,
    STAGING,
    STAR_TABLES,
)
from envspark.sinks import catalog
from envspark.sinks.files import quarantine
from envspark.workspace import run_concurrently

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Warehouse:
    """Star schema tables registered in one catalog schema and stored under ``folder``."""

    spark: SparkSession
    schema: str
    folder: str

    def __post_init__(self) -> None:
        catalog.check_table_name(self.schema)

    def table(self, name: str) -> DataFrame:
        """Read a table, raising if its columns differ from the declared schema."""
        table_df = self.spark.table(f"{self.schema}.{name}").drop(FACT_WEEK)
        catalog.check_columns(name, table_df, STAR_TABLES[name])
        return table_df

    def replace(
        self, name: str, df: DataFrame, expected_rows: int | None = None
    ) -> DataFrame:
        """Overwrite a table with the declared columns of ``df`` and return the new table."""
        partition_cols = [FACT_WEEK] if FACT_WEEK in df.columns else []
        output_df = df.select(*STAR_TABLES[name].names, *partition_cols)
        catalog.replace_table(
            output_df,
            f"{self.schema}.{name}",
            self.folder,
            partition_cols,
            expected_rows,
        )
        return self.table(name)

    def replace_dimension(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a dimension, first dropping the fact table if existing key mappings change."""
        fact_table = f"{self.schema}.{FACT}"
        dim_table = f"{self.schema}.{name}"
        if all(map(self.spark.catalog.tableExists, (fact_table, dim_table))):
            self.spark.catalog.refreshTable(dim_table)
            key_cols = STAR_TABLES[name].names[:2]
            if (
                self.table(name)
                .select(*key_cols)
                .subtract(df.select(*key_cols))
                .isEmpty()
            ):
                return self.replace(name, df)
            log.warning(
                "Dropping %s, as the keys of %s change; load it again", fact_table, name
            )
        catalog.drop_table(self.spark, fact_table)
        return self.replace(name, df)

    def load(self, scored_df: DataFrame, locations_df: DataFrame) -> None:
        """Overwrite the staging table, then both dimensions, then the dependent fact table.

        Staged rows for unregistered locations are quarantined and excluded from the fact table.
        """
        staging_df, keyed_locations_df = run_concurrently(
            self.spark,
            lambda: self.replace(STAGING, scored_df),
            lambda: star.build_location_dimension(locations_df),
        )
        # The dimension keys are about to change, so an interrupted load must not leave stale facts.
        catalog.drop_table(self.spark, f"{self.schema}.{FACT}")
        unregistered_df = staging_df.join(locations_df, "location_id", "left_anti")
        dim_datetime_df, dim_location_df, _ = run_concurrently(
            self.spark,
            lambda: self.replace(
                DIM_DATETIME, star.build_datetime_dimension(staging_df)
            ),
            lambda: self.replace(DIM_LOCATION, keyed_locations_df),
            lambda: quarantine(unregistered_df, self.folder, "unregistered_sites"),
        )
        positioned_df = with_file_position(self.spark.table(f"{self.schema}.{STAGING}"))
        fact_df = star.facts(
            positioned_df,
            dim_datetime_df,
            dim_location_df,
            "slice",
            "line",
            week_of("date").alias(FACT_WEEK),
        )
        self.replace(FACT, with_key_by_file_position(fact_df, "fact_id"))

    def reconciliation(self) -> DataFrame:
        """Return one row with table row counts, the unloaded row count and the staged date range."""
        staging_stats_df = self.table(STAGING).agg(
            count("*").alias("staging_rows"),
            F.min("date").alias("min_date"),
            F.max("date").alias("max_date"),
        )
        fact_row_count = self._row_count(FACT)
        return staging_stats_df.select(
            "staging_rows",
            self._row_count(DIM_DATETIME).alias("dim_datetime_rows"),
            self._row_count(DIM_LOCATION).alias("dim_location_rows"),
            fact_row_count.alias("fact_rows"),
            (col("staging_rows") - fact_row_count).alias("unloaded_rows"),
            "min_date",
            "max_date",
        )

    def check_foreign_keys(self) -> None:
        """Raise if a stored fact row references a key that is missing from its dimension."""
        check_foreign_keys(self.table)

    def column_listing(self, name: str) -> DataFrame:
        """List a table's columns with their data types and total and non-null row counts."""
        table_df = self.table(name)
        dtypes = dict(table_df.dtypes)

        def profile_column(column: str) -> list[Column]:
            return [
                lit(dtypes[column]).alias("data_type"),
                count("*").alias("table_rows"),
                count(column).alias("filled_rows"),
            ]

        profile_df = aggregate_columns(
            table_df, table_df.columns, profile_column, label="column_name"
        )
        return profile_df.select(lit(name).alias("table_name"), "*")

    def _row_count(self, name: str) -> Column:
        return self.table(name).agg(count("*")).scalar()


def check_foreign_keys(get_table: Callable[[str], DataFrame]) -> None:
    """Raise if any fact row has an orphaned foreign key. ``get_table`` looks up a table by name."""
    audit_df = union_all(
        star.audit_foreign_key(
            key, get_table(FACT).groupBy(key).count(), get_table(dimension), on=key
        )
        for key, dimension in FOREIGN_KEYS.items()
    )
    if violations := audit_df.filter(col("orphan_rows") > 0).collect():
        raise LoadCheckError(f"broken foreign keys:\n{format_table(violations)}")
