import datetime as dt

from zonewise.plans.deliveries import ROWS, deliver, monthly_zone_counts
from zonewise.session import Workspace

SCHEMA = "source_file string, pickup_datetime timestamp_ntz, pulocationid bigint"


def day(month, day=5):
    return dt.datetime(2024, month, day)


def test_a_new_delivery_replaces_its_file_and_refreshes_its_months(spark):
    # Made-up trips; the file of February holds late trips of January.
    ws = Workspace(spark)
    january = [("a=1/jan", day(1), 7), ("a=1/jan", day(1), 7), ("a=1/jan", day(1), None)]
    february = [("feb", day(1), 7), ("feb", day(1), 7), ("feb", day(2), 8)]
    march = [("mar", day(3), 9)]
    frame = lambda rows: spark.createDataFrame(rows, SCHEMA)
    counts = lambda: {(r.pickup_month.month, r.zone_id): r.trips for r in monthly_zone_counts(ws).collect()}

    assert [m.month for m in deliver(frame(january + february + march), ws)] == [1, 2, 3]
    assert counts() == {(1, 7): 4, (2, 8): 1, (3, 9): 1}
    assert [m.month for m in deliver(frame(january[1:]), ws)] == [1]
    assert counts() == {(1, 7): 3, (2, 8): 1, (3, 9): 1}
    deliver(frame(january[1:]), ws)  # once more, unchanged
    assert counts() == {(1, 7): 3, (2, 8): 1, (3, 9): 1}
    # The corrected file has left February, whose counts must go.
    assert [m.month for m in deliver(frame([("feb", day(4), 8)]), ws)] == [1, 2, 4]
    assert counts() == {(1, 7): 1, (3, 9): 1, (4, 8): 1}
    # No trip of the file has a zone any more.
    assert [m.month for m in deliver(frame([("mar", day(3), None)]), ws)] == [3]
    assert counts() == {(1, 7): 1, (4, 8): 1}
    assert deliver(frame([("mar", day(3), None)]), ws) == []
    rows = spark.read.schema(SCHEMA).parquet(ws.table_path(ROWS))
    assert sorted((r.source_file, r.pickup_datetime.month) for r in rows.collect()) == [
        ("a=1/jan", 1), ("a=1/jan", 1), ("feb", 4), ("mar", 3)]
