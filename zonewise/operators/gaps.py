"""Days that a feed lacks or holds only in part."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def days_of_years(years: DataFrame) -> DataFrame:
    """One row per day of each row's `year`, in `day`."""
    first = F.make_date("year", F.lit(1), F.lit(1))
    last = F.make_date("year", F.lit(12), F.lit(31))
    return years.withColumn("day", F.explode(F.sequence(first, last)))


def feed_gaps(daily: DataFrame, years: DataFrame) -> DataFrame:
    """Every day of each era's year, with its trips beside what is usual for that weekday.

    `daily` holds the trips of the days that have any (era, day, trips),
    `years` the year of each era (era, year). `usual` is the median of the
    era's days on the same weekday, days without trips left out, and `ratio`
    the trips relative to it. `gap_days` is the length of the run of days
    without trips that holds the day. All windows run over days, never trips.
    """
    days = days_of_years(years).join(daily, ["era", "day"], "left").select(
        "era", "day", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"))
    empty = F.col("trips") == 0
    weekday = Window.partitionBy("era", F.dayofweek("day"))
    usual = F.median(F.when(~empty, F.col("trips"))).over(weekday)
    # Days without trips share the number of the last day before them that has some.
    before = F.count_if(~empty).over(Window.partitionBy("era").orderBy("day"))
    run = Window.partitionBy("era", "_before")
    return (days.withColumn("usual", usual).withColumn("_before", before)
            .withColumn("gap_days", F.when(empty, F.count_if(empty).over(run)).otherwise(0).cast("int"))
            .select("era", "day", "trips", "usual", (F.col("trips") / F.col("usual")).alias("ratio"), "gap_days"))
