from zonewise.functions.calendar import register_period_function
from zonewise.operators import forecast, profile


def test_period_sql_function_labels_every_band(spark):
    name = register_period_function(spark)
    rows = spark.sql(f"SELECT h, {name}(h) AS p FROM VALUES (6), (7), (9), (10), (15), (16), (19), (20), "
                     f"(CAST(NULL AS INT)) AS t(h)").collect()
    got = {r.h: r.p for r in rows}
    assert got == {6: "NIGHT", 7: "AM_PEAK", 9: "AM_PEAK", 10: "MIDDAY", 15: "MIDDAY", 16: "PM_PEAK",
                   19: "PM_PEAK", 20: "NIGHT", None: "NIGHT"}


def test_regression_metrics_on_fixed_predictions(spark):
    df = spark.createDataFrame([(1, 2.0), (3, 3.0), (5, 4.0), (7, 9.0)], "trip_count bigint, prediction double")
    r = forecast.regression_metrics(df, "m").first()
    assert r.n_eval == 4
    assert abs(r.mean_absolute_error - 1.0) < 1e-12
    assert abs(r.mean_squared_error - 1.5) < 1e-12
    assert abs(r.median_absolute_error - 1.0) < 1e-12
    assert abs(r.r2_score - (1 - 1.5 / 5.0)) < 1e-12


def test_ordered_preview_uses_listed_order(spark):
    df = spark.createDataFrame([("NIGHT", 1), ("AM_PEAK", 2), ("MIDDAY", 3), ("OTHER", 4)], "p string, v int")
    rows = profile.ordered_preview(df, ["p"], 3, {"p": ["AM_PEAK", "MIDDAY", "PM_PEAK", "NIGHT"]}).collect()
    assert [r.p for r in rows] == ["AM_PEAK", "MIDDAY", "NIGHT"]
