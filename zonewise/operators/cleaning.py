"""Trip cleaning, calendar features and the validation report."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewise.functions.calendar import day_type, period_of_hour


@dataclass(frozen=True)
class Bounds:
    """Inclusive validity bounds of a trip; a null in a checked column fails."""
    lat: tuple[float, float] = (40.5, 40.9)
    lon: tuple[float, float] = (-74.3, -73.7)
    fare: tuple[float, float] = (2.5, 100.0)
    distance: tuple[float, float] = (0.1, 50.0)


DEFAULT_BOUNDS = Bounds()

RAW_COORDS = ["pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"]


def _between(col: str, lo_hi: tuple[float, float]) -> Column:
    # between() is null for a null input, so the row fails the filter.
    return F.col(col).between(F.lit(lo_hi[0]), F.lit(lo_hi[1]))


def validity_checks(bounds: Bounds = DEFAULT_BOUNDS) -> dict[str, Column]:
    """The four cleaning checks as boolean columns (null counts as failing)."""
    return {
        "pickup_bounds": _between("pickup_latitude", bounds.lat) & _between("pickup_longitude", bounds.lon),
        "dropoff_bounds": _between("dropoff_latitude", bounds.lat) & _between("dropoff_longitude", bounds.lon),
        "fare": _between("fare_amount", bounds.fare),
        "distance": _between("trip_distance", bounds.distance),
    }


def clean_predicate(bounds: Bounds = DEFAULT_BOUNDS) -> Column:
    checks = list(validity_checks(bounds).values())
    pred = checks[0]
    for c in checks[1:]:
        pred = pred & c
    return pred


def clean_trips(raw: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Keep trips whose both ends, fare and distance lie in the bounds.

    The predicate is a conjunction of simple comparisons, so it is pushed
    into the Parquet scan. Repeated rows are kept: each one is a trip record.
    """
    return raw.filter(clean_predicate(bounds))


def calendar_features(trips: DataFrame, ts: str = "pickup_datetime") -> DataFrame:
    """Add pickup_hour (0-23), pickup_dow (1 = Sunday) and pickup_month (1-12)."""
    return (trips
            .withColumn("pickup_hour", F.hour(ts))
            .withColumn("pickup_dow", F.dayofweek(ts))
            .withColumn("pickup_month", F.month(ts)))


def label_period(trips: DataFrame, hour: str = "pickup_hour", out: str = "time_period") -> DataFrame:
    return trips.withColumn(out, period_of_hour(hour))


def label_day_type(trips: DataFrame, dow: str = "pickup_dow", out: str = "day_type") -> DataFrame:
    return trips.withColumn(out, day_type(dow))


def cleaned_trips(raw: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """The cleaned trip table: renamed coordinates, calendar parts, period and day type."""
    df = clean_trips(raw, bounds)
    df = calendar_features(df)
    df = label_period(df)
    df = label_day_type(df)
    return df.select(
        "trip_id", "pickup_datetime", "dropoff_datetime",
        F.col("pickup_latitude").alias("pickup_lat"),
        F.col("pickup_longitude").alias("pickup_lon"),
        F.col("dropoff_latitude").alias("dropoff_lat"),
        F.col("dropoff_longitude").alias("dropoff_lon"),
        "trip_distance", "fare_amount", "passenger_count",
        "pickup_hour", "pickup_dow", "pickup_month", "time_period", "day_type")


CHECK_ORDER = ["pickup_bounds", "dropoff_bounds", "fare", "distance", "kept", "repeated"]


def validation_report(raw: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Rows failing each check, rows kept and exact repeated rows, over every raw row.

    One grouping over the whole row gives each distinct row with its copy
    count c; the check flags are constant within a group, so every figure is
    a c-weighted sum of that grouped frame and repeated = sum(c - 1). The
    map-side partial aggregation ships each distinct row once per task.
    """
    checks = validity_checks(bounds)
    flags = [F.coalesce(c, F.lit(False)).alias(n) for n, c in checks.items()]
    flags.append(F.coalesce(clean_predicate(bounds), F.lit(False)).alias("kept"))
    grouped = (raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("c"))
               .select("c", *flags))
    sums = [F.sum(F.when(F.col(n), 0).otherwise(F.col("c"))).alias(n) for n in checks]
    sums.append(F.sum(F.when(F.col("kept"), F.col("c")).otherwise(0)).alias("kept"))
    sums.append(F.sum(F.col("c") - 1).alias("repeated"))
    wide = grouped.agg(F.sum("c").alias("total"), *sums)
    stacked = F.expr(
        "stack(6, " + ", ".join(f"'{n}', cast(coalesce({n}, 0) as bigint)" for n in CHECK_ORDER)
        + ") as (check_name, failing)")
    return (wide.select(stacked, F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("total"))
            .withColumn("_o", F.array_position(F.array(*[F.lit(n) for n in CHECK_ORDER]), F.col("check_name")))
            .orderBy("_o").drop("_o"))
