"""The zone lookup as the trip reports use it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.text import NULL_TOKENS, null_if_token
from farebox.operators.joins import is_small

# A zone lookup holds a few hundred rows; anything up to this size is joined by broadcast.
MAX_ZONE_ROWS = 100_000

# SQL spelling of the null tokens, for the reference queries run by DuckDB.
NULL_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)

# Zone lookup with missing names read as null, as a DuckDB view body over ``taxi_zones``.
ZONE_NAMES_SQL = f"""
SELECT CAST(LocationID AS BIGINT) AS LocationID,
       CASE WHEN Zone IN ({NULL_TOKENS_SQL}) THEN NULL ELSE Zone END AS zone,
       CASE WHEN Borough IN ({NULL_TOKENS_SQL}) THEN NULL ELSE Borough END AS borough
FROM taxi_zones
"""


def zone_names(zones: DataFrame) -> DataFrame:
    """``(LocationID, zone, borough, service_zone)`` with null-token texts read as missing.

    Accepts the lookup as delivered (``LocationID, Borough, Zone, service_zone``) or as
    loaded with lowercased headers; Spark resolves the names case-insensitively.
    """
    return zones.select(
        F.col("LocationID").cast("bigint").alias("LocationID"),
        null_if_token(F.col("Zone")).alias("zone"),
        null_if_token(F.col("Borough")).alias("borough"),
        null_if_token(F.col("service_zone")).alias("service_zone"),
    )


def _side(names: DataFrame, prefix: str, with_borough: bool) -> DataFrame:
    cols = [F.col("LocationID").alias(f"_{prefix}_id"), F.col("zone").alias(f"{prefix}_zone")]
    if with_borough:
        cols.append(F.col("borough").alias(f"{prefix}_borough"))
    return names.select(*cols)


def enrich_zones(
    df: DataFrame,
    zones: DataFrame,
    pickup_id: str | None = "PULocationID",
    dropoff_id: str | None = "DOLocationID",
    with_borough: bool = False,
) -> DataFrame:
    """Adds ``pickup_zone`` and ``dropoff_zone`` (and boroughs) by two left lookups.

    The lookup is proven small once and broadcast to both joins, so the trip side is
    never shuffled. Null ids and ids without a zone give nulls; the lookup's ids are
    unique, so the joins neither add nor remove rows.
    """
    names = zone_names(zones)
    small = is_small(names, MAX_ZONE_ROWS)
    out = df
    for prefix, key in (("pickup", pickup_id), ("dropoff", dropoff_id)):
        if key is None:
            continue
        side = _side(names, prefix, with_borough)
        side = F.broadcast(side) if small else side
        out = out.join(side, out[key] == side[f"_{prefix}_id"], "left").drop(f"_{prefix}_id")
    return out
