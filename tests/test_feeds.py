import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from oracle import assert_same, duck
from zonewise.plans import feeds as feed_plans
from zonewise.session import Workspace
from zonewise.sources import feeds
from zonewise.sources.tables import read_table


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_feed_queries_match_sql_statements(spark, request, which):
    d = request.getfixturevalue(which)
    con = duck(d)
    assert_same(feed_plans.feed_load_job(spark, d), con, feed_plans.FILE_STATUS_SQL)
    assert_same(feed_plans.rideshare_typed(spark, d), con, feed_plans.RIDESHARE_TYPED_SQL)
    assert_same(feed_plans.feed_row_counts(spark, d), con, feed_plans.FEED_ROW_COUNTS_SQL)


def test_ingest_with_fallback_handles_drift_missing_columns_and_damaged_files(spark, scratch):
    # Made-up monthly files: whole, text and decimal fees, one without the flag, one with an unreadable fee.
    ts = dt.datetime(2019, 2, 1, 8, 0)
    written = {"whole": ("airport_fee int, wav_match_flag int", [(2, 1), (None, 0)]),
               "text": ("airport_fee string, wav_match_flag string", [(" 2.50", "Y")]),
               "decimal": ("airport_fee double", [(2e9,)]),
               "unreadable fee": ("airport_fee string", [("3",), ("n/a",), ("",), ("NaN",)]),
               "no rows": ("airport_fee int", [])}
    files = {name: os.path.join(scratch, name) for name in written}
    for name, (columns, rows) in written.items():
        spark.createDataFrame([(ts, *row) for row in rows], f"pickup_datetime timestamp_ntz, {columns}") \
            .coalesce(1).write.parquet(files[name])
    files["not parquet"] = os.path.join(scratch, "not-parquet")
    with open(files["not parquet"], "wb") as fh:
        fh.write(b"deliberately not a parquet file")
    # Deliberately damaged behind an intact footer, which only reading the values shows.
    files["damaged inside"] = os.path.join(scratch, "damaged-inside.parquet")
    whole = next(p for p in os.listdir(files["text"]) if p.endswith(".parquet"))
    with open(os.path.join(files["text"], whole), "rb") as fh:
        content = bytearray(fh.read())
    content[4:60] = b"\xff" * 56
    with open(files["damaged inside"], "wb") as fh:
        fh.write(content)
    target = T.StructType([T.StructField("pickup_datetime", T.TimestampNTZType()),
                           T.StructField("airport_fee", T.DoubleType()),
                           T.StructField("wav_match_flag", T.StringType())])
    table, status = feeds.ingest_with_fallback(spark, files, target)
    assert sorted(map(str, table.select("source_file", "airport_fee", "wav_match_flag").toPandas().to_numpy().tolist())) == sorted(map(
        str, [["whole", 2.0, "1"], ["whole", float("nan"), "0"], ["text", 2.5, "Y"], ["decimal", 2e9, None]]))
    assert {r.source_file: (r.status, r.rows, r.bad_values) for r in status.collect()} == {
        "whole": ("loaded", 2, 0), "text": ("loaded", 1, 0), "decimal": ("loaded", 1, 0), "no rows": ("loaded", 0, 0),
        "unreadable fee": ("bad_values", 0, 3), "not parquet": ("unreadable", 0, 0), "damaged inside": ("unreadable", 0, 0)}
    table, status = feeds.ingest_with_fallback(spark, {"not parquet": files["not parquet"]}, target)
    assert table.count() == 0 and status.count() == 1
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        feeds.ingest_with_fallback(spark, {"missing": os.path.join(scratch, "missing")}, target)


def test_bad_files_are_left_out_without_a_shuffle_of_trips(spark, sf0001):
    raw = read_table(spark, sf0001, "rideshare_trips")
    status = Workspace(spark).save(feeds.file_status(raw), "status")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        plan = feeds.type_rideshare(raw, status)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_feeds_without_a_loadable_file_count_zero_rows(spark, sf0001):
    status = spark.createDataFrame([("x_2019-02.parquet", 5, 1, False), ("x_2024-02.parquet", 7, 0, True)],
                                   "source_file string, rows long, bad_values long, loaded boolean")
    counts = {r.tbl: r.n for r in feed_plans.feed_counts(spark, sf0001, status).collect()}
    assert counts["fhvhv_2019"] == 0 and counts["fhvhv_2024"] == 7 and len(counts) == 4
