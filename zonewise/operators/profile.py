"""Profiles of cleaned trips: summary statistics, volumes, histograms, period figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonewise.functions.calendar import day_name

QUARTILES = [0.25, 0.5, 0.75]


def _unpivot(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value) rows, one per input row and column, values as double."""
    pairs = ", ".join(f"'{c}', cast(`{c}` as double)" for c in cols)
    return df.select(F.expr(f"stack({len(cols)}, {pairs}) as (column_name, value)"))


def describe_trips(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of each column.

    Moments come from one wide aggregate. Quartiles are exact (linear
    interpolation at (count - 1) x q): values are first counted per distinct
    value in a distributed, map-side combined aggregation, and `percentile`
    then runs with those counts as frequencies, so each column's final
    step holds its distinct values, not its rows. Cleaned trip columns are
    bounded in range and precision (6-decimal coordinates in a fixed box,
    cent fares, hours), which bounds that distinct set whatever the row count.
    """
    moments = []
    for c in cols:
        v = F.col(c).cast("double")
        moments += [F.count(v).alias(f"{c}__count"), F.avg(v).alias(f"{c}__mean"),
                    F.stddev_samp(v).alias(f"{c}__std"), F.min(v).alias(f"{c}__min"),
                    F.max(v).alias(f"{c}__max")]
    wide = df.agg(*moments)
    stacked = ", ".join(
        f"'{c}', `{c}__count`, `{c}__mean`, `{c}__std`, `{c}__min`, `{c}__max`" for c in cols)
    stats = wide.select(F.expr(
        f"stack({len(cols)}, {stacked}) as (column_name, count, mean, std, min, max)"))

    value_counts = (_unpivot(df, cols).where(F.col("value").isNotNull())
                    .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("freq")))
    quart = (value_counts.groupBy("column_name")
             .agg(F.percentile(F.col("value"), F.array(*[F.lit(q) for q in QUARTILES]),
                               F.col("freq")).alias("q")))
    order = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column_name"))
    return (stats.join(quart, "column_name", "left")
            .select("column_name", F.col("count").cast("bigint").alias("count"), "mean",
                    F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min",
                    F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p75"), "max")
            .orderBy(order))


def approx_quartiles(df: DataFrame, cols: list[str], accuracy: int = 10000) -> DataFrame:
    """Exact non-null counts and approximate quartiles (rank error about 1 / accuracy).

    percentile_approx keeps a fixed-size sketch per task and merges them,
    so its memory does not grow with the data. A column without any value has
    a count of 0 and no quartiles.
    """
    wide = df.agg(*(F.struct(F.lit(c).alias("column_name"), F.count(c).alias("count"),
                             F.percentile_approx(F.col(c).cast("double"), QUARTILES, accuracy).alias("q")).alias(c) for c in cols))
    return wide.select(F.inline(F.array(*cols))).select(
        "column_name", "count", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))


def hourly_volume(trips: DataFrame) -> DataFrame:
    return (trips.groupBy("pickup_hour").agg(F.count(F.lit(1)).alias("trips"))
            .orderBy("pickup_hour"))


def weekday_volume(trips: DataFrame) -> DataFrame:
    return (trips.groupBy("pickup_dow").agg(F.count(F.lit(1)).alias("trips"))
            .select("pickup_dow", day_name("pickup_dow").alias("day"), "trips")
            .orderBy("pickup_dow"))


def monthly_volume(trips: DataFrame) -> DataFrame:
    return (trips.groupBy("pickup_month").agg(F.count(F.lit(1)).alias("trips"))
            .orderBy("pickup_month"))


def calendar_counts(trips: DataFrame) -> DataFrame:
    """Trips per hour, per weekday and per month of pickup from one pass; the other two columns of a row are null.

    `part` names the column that a row counts by, so the volumes follow from
    this table without another look at the trips.
    """
    parts = ["pickup_hour", "pickup_dow", "pickup_month"]
    counts = trips.groupingSets([[p] for p in parts], *parts).agg(
        *(F.grouping(p).alias(f"_{p}") for p in parts), F.count(F.lit(1)).alias("trips"))
    part = F.coalesce(*(F.when(F.col(f"_{p}") == 0, p) for p in parts))
    return counts.select(*parts, part.alias("part"), "trips")


def distance_histogram(trips: DataFrame, col: str = "trip_distance", bins: int = 50) -> DataFrame:
    """Equal-width bins from the least to the greatest value; the last bin is closed.

    The range is one small aggregate (two scalars reach the driver); the
    binning is a map-side combined count; empty bins are filled from a
    generated bin table.
    """
    spark = trips.sparkSession
    lo, hi = trips.agg(F.min(col), F.max(col)).first()
    bin_ids = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return (bin_ids.select("bin", F.lit(None).cast("double").alias("lower"),
                               F.lit(None).cast("double").alias("upper"),
                               F.lit(0).cast("bigint").alias("trips")))
    width = (hi - lo) / bins
    if width == 0:
        b = F.lit(0)
    else:
        b = F.least(F.floor((F.col(col) - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    counts = (trips.where(F.col(col).isNotNull()).select(b.alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("trips")))
    return (bin_ids.join(counts, "bin", "left")
            .select("bin",
                    (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
                    (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
                    F.coalesce(F.col("trips"), F.lit(0)).cast("bigint").alias("trips"))
            .orderBy("bin"))


def period_summary(trips: DataFrame, period: str = "time_period") -> DataFrame:
    """Per period: trips, mean distance, mean fare, sample std of fare (2 places), busiest first."""
    agg = trips.groupBy(period).agg(
        F.count(F.lit(1)).alias("trips"),
        F.round(F.avg("trip_distance"), 2).alias("avg_dist"),
        F.round(F.avg("fare_amount"), 2).alias("avg_fare"),
        F.round(F.stddev_samp("fare_amount"), 2).alias("fare_std"))
    # The window runs over the 4-row aggregate, not the trips.
    w = Window.orderBy(F.col("trips").desc(), F.col(period))
    return (agg.select(F.row_number().over(w).cast("int").alias("rank"), period,
                       "trips", "avg_dist", "avg_fare", "fare_std")
            .orderBy("rank"))


def period_share(trips: DataFrame, period: str = "time_period") -> DataFrame:
    """Each period's trips and share of all trips (the window runs on the aggregate)."""
    agg = trips.groupBy(period).agg(F.count(F.lit(1)).alias("trips"))
    total = F.sum("trips").over(Window.partitionBy())
    return (agg.select(F.col(period).alias("period"), "trips",
                       (F.col("trips") / total).alias("share"))
            .orderBy("period"))


def ordered_preview(df: DataFrame, order: list, n: int | None = None, listed: dict | None = None) -> DataFrame:
    """Sort by several keys, optionally by a listed order of values, and keep the first `n` rows.

    `listed` maps a column to the order its values should appear in (values
    not listed go last); the cut after the sort is a top-k, not a full sort.
    """
    keys = []
    for c in order:
        if listed and c in listed:
            pos = F.array_position(F.array(*[F.lit(v) for v in listed[c]]), F.col(c))
            keys.append(F.when(pos == 0, F.lit(len(listed[c]) + 1)).otherwise(pos))
        keys.append(F.col(c) if isinstance(c, str) else c)
    out = df.orderBy(*keys)
    return out.limit(n) if n is not None else out
