"""What became of every raw row: counted, or set aside for the first reason that applies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewise.functions.calendar import year_range
from zonewise.operators import zones as zone_ops
from zonewise.operators.cleaning import clean_predicate

COUNTED = "counted"


def first_reason(reasons: dict[str, Column]) -> Column:
    """Name of the first condition that is true, `COUNTED` if none is; a condition that is null doesn't apply."""
    return F.coalesce(*(F.when(applies, name) for name, applies in reasons.items()), F.lit(COUNTED))


def coordinate_outcomes(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Raw coordinate trips with their `outcome`: failed_cleaning, unmapped_zone or counted."""
    clean = F.coalesce(clean_predicate(), F.lit(False))
    # Trips that are not clean get no position, so their polygons are never tested.
    placed = zone_ops.zone_or_null(raw, zones, F.when(clean, F.col("pickup_longitude")), F.when(clean, F.col("pickup_latitude")), "_zone")
    outcome = first_reason({"failed_cleaning": ~clean, "unmapped_zone": F.col("_zone").isNull()})
    return placed.withColumn("outcome", outcome).drop("_zone")


def zone_outcomes(raw: DataFrame, zone_dim: DataFrame, zone_col: str, ts: str, years: list[int] | None = None,
                  text_id: bool = False) -> DataFrame:
    """Raw zone-level trips with their `outcome`: other_year, no_zone_id, unreadable_zone_id, unmapped_zone or counted.

    `years` are the years of pickup that count, all if not given. `zone_dim`
    holds the valid zones, marked for a broadcast.
    """
    zone = zone_ops.numeric_id(zone_col) if text_id else F.col(zone_col).cast("bigint")
    known = zone_dim.select(F.col("zone_id").alias("_known"))
    reasons = {}
    if years is not None:
        in_years = F.lit(False)
        for year in years:
            in_years |= F.coalesce(year_range(ts, year), F.lit(False))
        reasons["other_year"] = ~in_years
    reasons["no_zone_id"] = F.col(zone_col).isNull()
    if text_id:  # an id of too many digits is readable, but belongs to no zone
        reasons["unreadable_zone_id"] = ~F.trim(F.col(zone_col)).rlike(zone_ops.NUMERIC_ID)
    reasons["unmapped_zone"] = F.col("_known").isNull()
    return raw.withColumn("_zone", zone).join(known, F.col("_zone") == F.col("_known"), "left").withColumn(
        "outcome", first_reason(reasons)).drop("_zone", "_known")
