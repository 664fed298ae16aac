"""Demand forecasting jobs: repeatable split, three regressions and their comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonewise.operators import forecast as fc
from zonewise.operators import grid
from zonewise.plans.trips import load_cleaned_trips
from zonewise.session import Workspace, ensure_workspace
from zonewise.sources import sinks

MODELS = ["1_linear_numeric", "2_linear_categorical", "3_boosted_tree"]


def load_split(spark: SparkSession, data_dir: str, fraction: float = 0.2) -> DataFrame:
    demand = grid.zone_demand(load_cleaned_trips(spark, data_dir))
    return fc.demand_split(demand, fraction)


def demand_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_split(spark, data_dir)


def _cached_split(spark: SparkSession, data_dir: str) -> DataFrame:
    # Model fitting makes many passes over the training rows; the demand
    # table is a small aggregate, so it is checkpointed once and reused.
    return load_split(spark, data_dir).checkpoint()


def demand_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    split = _cached_split(spark, data_dir)
    return fc.predict_held_out(split, fc.fit(split, fc.linear_pipeline()))


def demand_linear_onehot(spark: SparkSession, data_dir: str) -> DataFrame:
    split = _cached_split(spark, data_dir)
    return fc.predict_held_out(split, fc.fit(split, fc.linear_pipeline(one_hot=True)))


def demand_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    split = _cached_split(spark, data_dir)
    return fc.predict_held_out(split, fc.fit(split, fc.boosted_pipeline()))


def linear_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    split = _cached_split(spark, data_dir)
    return fc.linear_weights(fc.fit(split, fc.linear_pipeline()), spark)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    split = _cached_split(spark, data_dir)
    return fc.feature_importance(fc.fit(split, fc.boosted_pipeline()), spark)


def demand_forecast_job(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Fit the three demand models on one shared split and compare their held-out scores.

    Keeps the trained models, the linear weights and the tree importances
    under the run folder.
    """
    ws = ensure_workspace(spark, workspace)
    split = sinks.materialize_table(load_split(spark, data_dir), ws, "zone_demand_split")
    pipelines = [fc.linear_pipeline(), fc.linear_pipeline(one_hot=True), fc.boosted_pipeline()]
    scores = None
    for name, pipe in zip(MODELS, pipelines):
        model = fc.fit(split, pipe)
        model.write().overwrite().save(ws.table_path(f"model_{name}"))
        if name == MODELS[0]:
            sinks.materialize_table(fc.linear_weights(model, spark), ws, "linear_weights")
        if name == MODELS[2]:
            sinks.materialize_table(fc.feature_importance(model, spark), ws, "feature_importance")
        preds = sinks.materialize_table(fc.predict_held_out(split, model), ws, f"predictions_{name}")
        sinks.materialize_table(fc.regression_metrics(preds, name), ws, f"metrics_{name}")
        s = fc.evaluate(preds, name)
        scores = s if scores is None else scores.unionByName(s)
    return sinks.materialize_table(scores, ws, "model_comparison").orderBy("model")
