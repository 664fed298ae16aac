"""Calendar columns: hour, weekday, month, time period and day type."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Time periods in their reporting order; AM_PEAK is the static baseline.
PERIODS = ["AM_PEAK", "MIDDAY", "PM_PEAK", "NIGHT"]
BASELINE_PERIOD = "AM_PEAK"

# Hour bands of the periods, inclusive; every other hour (and a null hour)
# is NIGHT.
PERIOD_BANDS = [("AM_PEAK", 7, 9), ("MIDDAY", 10, 15), ("PM_PEAK", 16, 19)]
OTHER_PERIOD = "NIGHT"

# English short weekday names for Spark's dayofweek numbering, 1 = Sunday.
DAY_NAMES = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]


def period_of_hour(hour: Column | str, bands=PERIOD_BANDS, other: str = OTHER_PERIOD) -> Column:
    """Label an hour of day with its period; unmatched or null hours get `other`."""
    hour = F.col(hour) if isinstance(hour, str) else hour
    expr = None
    for name, lo, hi in bands:
        cond = hour.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(other))


def day_type(dow: Column | str) -> Column:
    """WEEKEND for Sunday (1) and Saturday (7), else WEEKDAY."""
    dow = F.col(dow) if isinstance(dow, str) else dow
    return F.when(dow.isin(1, 7), F.lit("WEEKEND")).otherwise(F.lit("WEEKDAY"))


def day_name(dow: Column | str) -> Column:
    """Short weekday name derived from the value (1 = Sun), not from position."""
    dow = F.col(dow) if isinstance(dow, str) else dow
    return F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), dow)


def period_order(period: Column | str) -> Column:
    """1-based position of a period in PERIODS (0 when unknown), for sorting."""
    period = F.col(period) if isinstance(period, str) else period
    return F.array_position(F.array(*[F.lit(p) for p in PERIODS]), period)


def year_range(ts: Column | str, year: int) -> Column:
    """`ts` falls in calendar `year`, written as a range so Parquet can skip row groups."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    lo = F.lit(f"{year}-01-01 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{year + 1}-01-01 00:00:00").cast("timestamp_ntz")
    return (ts >= lo) & (ts < hi)


def register_period_function(spark: SparkSession, name: str = "time_period") -> str:
    """Register the period labelling as a temporary SQL function `name(hour)`."""
    cases = " ".join(f"WHEN h BETWEEN {lo} AND {hi} THEN '{p}'" for p, lo, hi in PERIOD_BANDS)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(h INT) RETURNS STRING "
        f"RETURN CASE {cases} ELSE '{OTHER_PERIOD}' END")
    return name
