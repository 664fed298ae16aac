"""Demand regressions on the cell-hour demand table with MLlib."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonewise.operators.grid import DEMAND_KEYS
from zonewise.operators.sampling import hash_split

FEATURES = ["pickup_hour", "pickup_dow", "pickup_month", "lat_bucket", "lon_bucket"]
CATEGORICAL = ["pickup_hour", "pickup_dow", "pickup_month"]
LABEL = "trip_count"

# Display labels of the features in importance reports.
FEATURE_LABELS = {"lon_bucket": "Longitude", "lat_bucket": "Latitude", "pickup_dow": "Day of week",
                  "pickup_hour": "Hour", "pickup_month": "Month"}

# Elastic net with L1 = L2 = 0.1: Spark's penalty is regParam x (alpha L1 + (1 - alpha) / 2 L2).
REG_PARAM = 0.2
ELASTIC_NET = 0.5
BOOST_ROUNDS = 50
BOOST_STEP = 0.1
BOOST_SUBSAMPLE = 0.8
BOOST_DEPTH = 6
# Enough bins that every 0.01-degree cell of the city box gets its own split point.
BOOST_BINS = 128
SEED = 42


def demand_split(demand: DataFrame, fraction: float = 0.2, seed: int = 7) -> DataFrame:
    """Flag a repeatable random `fraction` of demand rows as held out (decided by the key only)."""
    return hash_split(demand, DEMAND_KEYS, fraction, seed)


def _double_features(df: DataFrame) -> DataFrame:
    return df.select(*DEMAND_KEYS, F.col(LABEL).cast("double").alias("label"), *(
        [F.col(c) for c in df.columns if c not in DEMAND_KEYS and c != LABEL]))


def linear_pipeline(one_hot: bool = False) -> Pipeline:
    stages = []
    if one_hot:
        stages.append(OneHotEncoder(inputCols=CATEGORICAL, outputCols=[f"{c}_oh" for c in CATEGORICAL],
                                    dropLast=False, handleInvalid="keep"))
        inputs = [f"{c}_oh" for c in CATEGORICAL] + ["lat_bucket", "lon_bucket"]
    else:
        inputs = FEATURES
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features"))
    stages.append(LinearRegression(featuresCol="features", labelCol="label", regParam=REG_PARAM,
                                   elasticNetParam=ELASTIC_NET, maxIter=100))
    return Pipeline(stages=stages)


def boosted_pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="label", maxIter=BOOST_ROUNDS, stepSize=BOOST_STEP,
                     subsamplingRate=BOOST_SUBSAMPLE, maxDepth=BOOST_DEPTH, maxBins=BOOST_BINS, seed=SEED),
    ])


def fit(split: DataFrame, pipeline: Pipeline) -> PipelineModel:
    """Fit on the training rows (is_eval false) only."""
    train = _double_features(split.where(~F.col("is_eval")))
    return pipeline.fit(train)


def predict_held_out(split: DataFrame, model: PipelineModel) -> DataFrame:
    held = _double_features(split.where(F.col("is_eval")))
    return (model.transform(held)
            .select(*DEMAND_KEYS, F.col("label").cast("bigint").alias(LABEL), "prediction"))


def evaluate(predictions: DataFrame, model_name: str) -> DataFrame:
    """Held-out n, R2 = 1 - SSE / SST, mean absolute error and RMSE in one aggregate."""
    y, p = F.col(LABEL).cast("double"), F.col("prediction")
    m = predictions.agg(F.count(F.lit(1)).alias("n_eval"), F.avg(y).alias("ybar"),
                        F.sum((y - p) * (y - p)).alias("sse"), F.sum(F.abs(y - p)).alias("sae"),
                        F.sum(y * y).alias("syy"), F.sum(y).alias("sy"))
    sst = F.col("syy") - F.col("sy") * F.col("sy") / F.col("n_eval")
    return m.select(F.lit(model_name).alias("model"), "n_eval",
                    F.when(sst > 0, 1 - F.col("sse") / sst).alias("r2"),
                    (F.col("sae") / F.col("n_eval")).alias("mae"),
                    F.sqrt(F.col("sse") / F.col("n_eval")).alias("rmse"))


def regression_metrics(predictions: DataFrame, model_name: str) -> DataFrame:
    """The full held-out metric set: MAE, MSE, MSLE, median absolute error, R2, explained variance.

    One aggregate; the median absolute error is an exact percentile over the
    held-out rows. MSLE is null when a label or prediction is at or below -1.
    """
    y, p = F.col(LABEL).cast("double"), F.col("prediction")
    err = y - p
    log_ok = F.min(F.least(y, p)) > -1
    return predictions.agg(
        F.lit(model_name).alias("model"), F.count(F.lit(1)).alias("n_eval"),
        F.avg(F.abs(err)).alias("mean_absolute_error"),
        F.avg(err * err).alias("mean_squared_error"),
        F.when(log_ok, F.avg(F.pow(F.log1p(y) - F.log1p(p), 2))).alias("mean_squared_log_error"),
        F.percentile(F.abs(err), F.lit(0.5)).alias("median_absolute_error"),
        (1 - F.avg(err * err) / F.var_pop(y)).alias("r2_score"),
        (1 - F.var_pop(err) / F.var_pop(y)).alias("explained_variance"))


def linear_weights(model: PipelineModel, spark) -> DataFrame:
    """Signed weights of a numeric linear model on the original feature scale, largest |w| first."""
    lr = model.stages[-1]
    rows = [(f, float(w)) for f, w in zip(FEATURES, lr.coefficients.toArray())]
    rows.append(("__INTERCEPT__", float(lr.intercept)))
    df = spark.createDataFrame(rows, "feature string, weight double")
    w = Window.orderBy(F.abs("weight").desc(), "feature")
    return df.select(F.row_number().over(w).cast("int").alias("position"), "feature", "weight")


def feature_importance(model: PipelineModel, spark) -> DataFrame:
    """Split-gain importance of each feature of the boosted model (sums to 1), largest first."""
    gbt = model.stages[-1]
    imp = gbt.featureImportances.toArray()
    rows = [(f, FEATURE_LABELS.get(f, f), float(imp[i]) if i < len(imp) else 0.0)
            for i, f in enumerate(FEATURES)]
    df = spark.createDataFrame(rows, "feature string, label string, importance double")
    w = Window.orderBy(F.col("importance").desc(), "feature")
    return df.select(F.row_number().over(w).cast("int").alias("position"), "feature", "label", "importance")
