import pytest
from pyspark.sql import functions as F

from zonewise.plans import published, trips
from zonewise.session import Workspace
from zonewise.sources import sinks


@pytest.fixture
def name(spark):
    name = "published_by_a_test"
    yield name
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_other_sessions_find_the_study_tables_by_name(spark, sf0001):
    first = {r.table_name: r.n_rows for r in published.study_tables_job(spark, sf0001).collect()}
    again = {r.table_name: r.n_rows for r in published.study_tables_job(spark, sf0001).collect()}
    assert first == again and len(first) == 6 and first["cleaned_trips"] == first["trips_with_period"] > 0
    later = spark.newSession()
    for name, table in published.study_tables(spark, sf0001).items():
        found = later.table(name)
        assert found.columns == table.columns and found.count() == first[name]
    cleaned = trips.load_cleaned_trips(spark, sf0001)
    assert spark.table("trips_with_period").exceptAll(cleaned).isEmpty()


def test_a_failed_write_leaves_the_old_table(spark, name):
    ws = Workspace(spark)
    sinks.publish_table(spark.range(5), ws, name)
    broken = spark.range(100).select(F.when(F.col("id") < 90, F.col("id")).otherwise(F.raise_error(F.lit("lost"))).cast("long").alias("id"))
    with pytest.raises(Exception, match="lost"):
        sinks.publish_table(broken, ws, name)
    assert spark.table(name).count() == 5
    with pytest.raises(ValueError, match="other columns"):
        sinks.publish_table(spark.range(1).select(F.lit("x").alias("id")), ws, name)
    reader = spark.table(name)  # planned before the table is replaced
    sinks.publish_table(spark.range(0), ws, name)
    assert spark.table(name).count() == 0 and spark.table(name).columns == ["id"]
    assert reader.count() in (0, 5)
