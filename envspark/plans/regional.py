"""Spatial aggregation, imputation and clustering across neighbouring sites."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
)

from envspark.functions.geo import has_valid_coordinates
from envspark.functions.scores import DEFAULT_RULES, pollen_mean_or_null
from envspark.operators.components import connected_components
from envspark.operators.proximity import (
    Neighbourhoods,
    find_nearest_within_radius,
    find_neighbourhoods,
    get_site_positions,
)
from envspark.operators.reshape import union_all
from envspark.operators.scoring import score_means, partial_score_aggregates
from envspark.plans.current import current_conditions
from envspark.plans.inputs import read_current_hours, with_local_day
from envspark.schemas import AIR, SITE_DAY_KEYS, SITE_HOUR_KEYS
from envspark.sources.tables import read_locations
from envspark.workspace import (
    AppendableScratchTable,
    observe_metrics,
    write_scratch_table,
)

_GROUP_DAY_KEYS = ["group_id", "local_day"]


def daily_risk_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average both scores and count at-risk sites per day and one-degree grid cell."""
    is_at_risk = greatest("respiratory_risk_flag", "poor_air_quality_flag") == 1
    daily_df = (
        with_local_day(current_conditions(spark, data_dir))
        .groupBy(*SITE_DAY_KEYS)
        .agg(
            F.count("*").alias("hours"),
            bool_or(is_at_risk).alias("at_risk"),
            *partial_score_aggregates(),
        )
    )
    return (
        daily_df.join(
            read_locations(spark, data_dir).filter(has_valid_coordinates()),
            "location_id",
        )
        .groupBy(
            floor("latitude").cast("int").alias("cell_lat"),
            floor("longitude").cast("int").alias("cell_lon"),
            "local_day",
        )
        .agg(
            F.count("*").alias("site_count"),
            F.sum("hours").alias("hour_count"),
            *score_means(),
            count_if("at_risk").alias("sites_at_risk"),
        )
    )


def nearest_site_pollen(
    spark: SparkSession, data_dir: str, radius_km: float = 30
) -> DataFrame:
    """Impute missing hourly pollen, which would otherwise score as zero, from the nearest site.

    Each site's nearest donor is found once. Only hours missing from that donor are searched again.
    """
    positions_df = get_site_positions(read_locations(spark, data_dir))
    air_df = read_current_hours(spark, data_dir, AIR)
    hourly_df = write_scratch_table(
        air_df.select(*SITE_HOUR_KEYS, pollen_mean_or_null().alias("pollen_mean"))
    )
    missing_df = hourly_df.filter(isnull("pollen_mean")).select(*SITE_HOUR_KEYS)
    donors_df = hourly_df.filter(isnotnull("pollen_mean"))

    def find_nearest_donors(recipients_df: DataFrame, *join_keys: str) -> DataFrame:
        key_dfs = (
            df.select("location_id", *join_keys) for df in (recipients_df, donors_df)
        )
        geolocated_dfs = (
            df.distinct().join(positions_df, "location_id") for df in key_dfs
        )
        return find_nearest_within_radius(*geolocated_dfs, list(join_keys), radius_km)

    def with_pollen(matches_df: DataFrame) -> DataFrame:
        donor_pollen_df = donors_df.withColumnRenamed("location_id", "nearest_id")
        return matches_df.join(donor_pollen_df, ["nearest_id", "valid_at"], "left")

    first_pass_df = with_pollen(
        missing_df.join(find_nearest_donors(missing_df), "location_id")
    )
    fallback_df = with_pollen(
        find_nearest_donors(first_pass_df.filter(isnull("pollen_mean")), "valid_at")
    )
    imputed_df = first_pass_df.filter(isnotnull("pollen_mean")).unionByName(fallback_df)
    return missing_df.join(imputed_df, SITE_HOUR_KEYS, "left").select(
        *SITE_HOUR_KEYS,
        col("nearest_id").alias("donor_id"),
        "distance_km",
        col("pollen_mean").alias("borrowed_pollen_mean"),
    )


def pollen_neighbour_spread(
    spark: SparkSession, data_dir: str, radius_km: float = 20
) -> DataFrame:
    """Impute missing daily pollen by propagating levels breadth-first across neighbouring sites.

    ``fill_round`` is the hop count from a measured site; both columns stay null if unreachable.
    """
    daily_df = write_scratch_table(
        with_local_day(read_current_hours(spark, data_dir, AIR))
        .groupBy(*SITE_DAY_KEYS)
        .agg(avg(pollen_mean_or_null()).alias("pollen_level"))
    )
    measured_df = daily_df.filter(isnotnull("pollen_level")).withColumn(
        "fill_round", lit(0)
    )
    missing_df = daily_df.filter(isnull("pollen_level")).select(*SITE_DAY_KEYS)
    neighbourhoods = find_neighbourhoods(
        _read_site_coordinates(missing_df, data_dir),
        _read_site_coordinates(daily_df, data_dir),
        radius_km,
    )

    # Only the frontier propagates levels, and its visited neighbours are at most one hop older.
    imputed_table = AppendableScratchTable(spark)
    previous_df = measured_df
    frontier_df = measured_df
    for hop in count(1):
        candidates_df = missing_df.join(
            previous_df.union(frontier_df), SITE_DAY_KEYS, "left_anti"
        )
        reached_df = _neighbour_means(frontier_df, neighbourhoods).join(
            candidates_df, SITE_DAY_KEYS, "left_semi"
        )
        observed_df, metrics = observe_metrics(
            reached_df.withColumn("fill_round", lit(hop)), rows=F.count("*")
        )
        previous_df = frontier_df
        frontier_df = imputed_table.add(observed_df)
        if not metrics.get["rows"]:
            break
    return measured_df.unionByName(
        missing_df.join(imputed_table.read(), SITE_DAY_KEYS, "left")
    )


def _neighbour_means(levels_df: DataFrame, neighbourhoods: Neighbourhoods) -> DataFrame:
    return (
        levels_df.join(neighbourhoods.members, "location_id")
        .groupBy(*_GROUP_DAY_KEYS)
        .agg(F.sum("pollen_level").alias("total"), F.count("*").alias("sites"))
        .join(neighbourhoods.reaches, "group_id")
        .groupBy(*SITE_DAY_KEYS)
        .agg((F.sum("total") / F.sum("sites")).alias("pollen_level"))
    )


def poor_air_events(
    spark: SparkSession, data_dir: str, radius_km: float = 30
) -> DataFrame:
    """Cluster poor air quality days into events spanning neighbouring sites and consecutive days.

    An event is identified by its first site-day: the earliest day, then the smallest location ID.
    """
    poor_days_df = write_scratch_table(
        with_local_day(read_current_hours(spark, data_dir, AIR))
        .filter(DEFAULT_RULES.raises("poor_air_quality_flag"))
        .groupBy(*SITE_DAY_KEYS)
        .agg(F.count("*").alias("poor_hours"))
    )
    poor_sites_df = write_scratch_table(_read_site_coordinates(poor_days_df, data_dir))
    neighbourhoods = find_neighbourhoods(poor_sites_df, poor_sites_df, radius_km)
    root_node = coalesce("root", "node")
    event_keys = {"event_day": root_node["day"], "event_location_id": root_node["site"]}
    labelled_df = write_scratch_table(
        poor_days_df.withColumn("node", _site_day_node())
        .join(
            connected_components(_build_event_edges(poor_days_df, neighbourhoods)),
            "node",
            "left",
        )
        .withColumns(event_keys)
        .drop("node", "root")
    )
    event_sizes_df = labelled_df.groupBy(*event_keys).agg(
        F.count("*").alias("event_site_days"),
        count_distinct("location_id").alias("event_sites"),
    )
    # Materialize the sizes so Spark can split skewed join partitions for very large events.
    return labelled_df.join(
        write_scratch_table(event_sizes_df), list(event_keys)
    ).select(*labelled_df.columns, "event_site_days", "event_sites")


def _build_event_edges(
    poor_days_df: DataFrame, neighbourhoods: Neighbourhoods
) -> DataFrame:
    """Build edges that give the same connected components as linking every pair of neighbours.

    Each site-day links to one representative per reachable group, on the same day and the next.
    Other members of a reached group that have poor air quality link to their representative.
    """
    day = col("local_day")
    members_df = poor_days_df.join(neighbourhoods.members, "location_id")
    representatives_df = members_df.groupBy(*_GROUP_DAY_KEYS).agg(
        F.min("location_id").alias("delegate")
    )
    sources_df = poor_days_df.select(
        "location_id",
        _site_day_node().alias("a"),
        explode(array(day, day + 1)).alias("local_day"),
    )
    reached_df = sources_df.join(neighbourhoods.reaches, "location_id").join(
        representatives_df, _GROUP_DAY_KEYS
    )
    reached_members_df = members_df.join(
        reached_df.select(*_GROUP_DAY_KEYS, "delegate").distinct(), _GROUP_DAY_KEYS
    )
    return union_all(
        [
            reached_df.select("a", _site_day_node("delegate").alias("b")),
            reached_members_df.select(
                _site_day_node().alias("a"), _site_day_node("delegate").alias("b")
            ),
            # A site without coordinates is in no group, but still links to its own next day.
            sources_df.join(poor_days_df, SITE_DAY_KEYS).select(
                "a", _site_day_node().alias("b")
            ),
        ]
    )


def _site_day_node(site_col: str = "location_id") -> Column:
    return struct(col("local_day").alias("day"), col(site_col).alias("site"))


def _read_site_coordinates(df: DataFrame, data_dir: str) -> DataFrame:
    """Read the positions of the sites that appear in ``df``."""
    positions_df = get_site_positions(read_locations(df.sparkSession, data_dir))
    return positions_df.join(
        df.select("location_id").distinct(), "location_id", "left_semi"
    )
