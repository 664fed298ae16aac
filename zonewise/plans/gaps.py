"""Report of the days that the study's feeds lack, to read before eras are compared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.operators import eras as era_ops
from zonewise.operators.gaps import feed_gaps
from zonewise.sources.tables import read_table

# Feed, its pickup time, and the era of each year that counts.
FEEDS = [
    ("coord_trips", "pickup_datetime", {2015: "yellow_2015"}),
    ("green_trips", "pickup_datetime", {2015: "green_2015"}),
    ("yellow_trips", "tpep_pickup_datetime", era_ops.YELLOW_ERAS),
    ("rideshare_trips", "pickup_datetime", era_ops.RIDESHARE_ERAS),
]

# --- the same result stated as DuckDB SQL (used by the tests) ---

FEED_GAPS_SQL = """
WITH picked AS (
    SELECT 'yellow_2015' AS era, 2015 AS y, pickup_datetime AS ts FROM coord_trips
    UNION ALL SELECT 'green_2015', 2015, pickup_datetime FROM green_trips
    UNION ALL SELECT 'yellow_2024', 2024, tpep_pickup_datetime FROM yellow_trips
    UNION ALL SELECT 'fhvhv_2019', 2019, pickup_datetime FROM rideshare_trips
    UNION ALL SELECT 'fhvhv_2024', 2024, pickup_datetime FROM rideshare_trips),
eras(era, y) AS (VALUES ('yellow_2015', 2015), ('green_2015', 2015), ('yellow_2024', 2024), ('fhvhv_2019', 2019), ('fhvhv_2024', 2024)),
calendar AS (
    SELECT era, CAST(unnest(generate_series(make_date(y, 1, 1), make_date(y, 12, 31), INTERVAL 1 DAY)) AS DATE) AS day FROM eras),
daily AS (
    SELECT c.era, c.day, count(p.ts) AS trips
    FROM calendar c LEFT JOIN picked p ON p.era = c.era AND CAST(p.ts AS DATE) = c.day GROUP BY 1, 2),
usual AS (SELECT era, dayofweek(day) AS dow, median(trips) AS usual FROM daily WHERE trips > 0 GROUP BY 1, 2)
SELECT d.era, d.day, d.trips, u.usual, d.trips / u.usual AS ratio,
       CASE WHEN d.trips > 0 THEN 0 ELSE
           coalesce((SELECT min(n.day) FROM daily n WHERE n.era = d.era AND n.day > d.day AND n.trips > 0), make_date(year(d.day) + 1, 1, 1))
           - coalesce((SELECT max(n.day) FROM daily n WHERE n.era = d.era AND n.day < d.day AND n.trips > 0), make_date(year(d.day) - 1, 12, 31))
           - 1 END AS gap_days
FROM daily d LEFT JOIN usual u ON u.era = d.era AND u.dow = dayofweek(d.day)
"""


def feed_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of every era on every day of its year: how they compare with the usual, and how long a gap lasts.

    Raw rows count, before any cleaning, so a day that is low here was not
    delivered in full.
    """
    daily, years = [], []
    for feed, ts, eras in FEEDS:
        rows, era = era_ops.of_years(read_table(spark, data_dir, feed, [ts]), eras, ts)
        daily.append(rows.groupBy(era.alias("era"), F.to_date(ts).alias("day")).agg(F.count(F.lit(1)).alias("trips")))
        years += [(name, year) for year, name in eras.items()]
    return feed_gaps(era_ops.union_feeds(daily), spark.createDataFrame(years, "era string, year int")).orderBy("era", "day")
