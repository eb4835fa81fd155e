"""IANA time zone validation and UTC-to-local conversion."""

from __future__ import annotations

from functools import cache
from itertools import chain

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    coalesce,
    convert_timezone,
    create_map,
    find_in_set,
    lit,
    try_element_at,
)

# Maps IANA names missing from the JVM's zone list to supported zones with the same rules.
ZONE_ALIASES = {
    "EST": "Etc/GMT+5",
    "GMT+0": "Etc/GMT",
    "GMT-0": "Etc/GMT",
    "HST": "Etc/GMT+10",
    "MST": "Etc/GMT+7",
    "ROC": "Asia/Taipei",
}


def is_zone(name: Column | str) -> Column:
    """Check for an exact IANA zone name. Spark itself would also accept '+02:00' and 'PST'."""
    return find_in_set(name, lit(",".join(_get_zone_names()))) > 0


def resolve_alias(zone: Column | str) -> Column:
    """Resolve an IANA name to a zone id that :func:`utc_to_local` accepts."""
    aliases = create_map(*map(lit, chain.from_iterable(ZONE_ALIASES.items())))
    return coalesce(try_element_at(aliases, zone), zone)


def utc_to_local(utc_time: Column | str, zone: Column) -> Column:
    """Convert a UTC timestamp to local time in the given zone, accounting for DST."""
    return convert_timezone(lit("UTC"), zone, utc_time)


@cache
def _get_zone_names() -> list[str]:
    """List the JVM's zone names plus aliases, since the JVM performs the conversions."""
    query = "SELECT java_method('java.time.ZoneId', 'getAvailableZoneIds')"
    zone_ids = SparkSession.active().sql(query).first()[0].strip("[]").split(", ")
    return sorted(
        {*ZONE_ALIASES, *(name for name in zone_ids if not name.startswith("SystemV/"))}
    )
