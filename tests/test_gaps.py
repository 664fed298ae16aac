import pytest

from oracle import assert_same, duck
from zonewise.operators.gaps import feed_gaps
from zonewise.plans import gaps


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql_statement(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(gaps.feed_gap_report(spark, data_dir), duck(data_dir), gaps.FEED_GAPS_SQL)


def test_gaps_at_the_ends_of_a_year_and_between(spark):
    # Made-up counts: trips on two Mondays and a Tuesday of January 2024 only, and an era without any.
    daily = spark.createDataFrame([("a", "2024-01-08", 10), ("a", "2024-01-15", 20), ("a", "2024-01-16", 5)],
                                  "era string, day string, trips bigint").selectExpr("era", "to_date(day) AS day", "trips")
    years = spark.createDataFrame([("a", 2024), ("none", 2019)], "era string, year int")
    rows = {(r.era, str(r.day)): r for r in feed_gaps(daily, years).collect()}
    assert len(rows) == 366 + 365
    found = lambda day: tuple(rows["a", day])[2:]
    assert found("2024-01-01") == (0, 15.0, 0.0, 7)
    assert found("2024-01-08") == (10, 15.0, 10 / 15, 0)
    assert found("2024-01-10") == (0, None, None, 6)
    assert found("2024-12-31") == (0, 5.0, 0.0, 366 - 16)
    assert tuple(rows["none", "2019-06-01"])[2:] == (0, None, None, 365)
