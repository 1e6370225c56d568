"""Next-day demand forecasting with MLlib, stockout risk labels and reorder recommendations.

One global random forest is trained on all series; MLlib trains it across
the executors (tree statistics are aggregated per node group, rows never
leave their partitions). Scoring is a plain ``transform``. Downstream
operators accept any predictions table with the documented columns.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsight.operators.features import stockout_risk
from shelfsight.operators.warehouse import HIERARCHY

# The 19 model inputs, in model order.
MODEL_FEATURES = [
    "sale_amount",
    "lag_1_sales",
    "lag_3_sales",
    "lag_7_sales",
    "rolling_3_mean",
    "rolling_7_mean",
    "rolling_7_std",
    "stock_hour6_22_cnt",
    "total_stockout_hours",
    "discount",
    "holiday_flag",
    "activity_flag",
    "precpt",
    "avg_temperature",
    "avg_humidity",
    "avg_wind_level",
    "day_of_week",
    "week_of_year",
    "month",
]
LABEL = "target_next_day_sales"


def model_inputs(features: DataFrame) -> DataFrame:
    """Numeric inputs as doubles with NULL read as 0, plus the label as double."""
    return features.select(
        *[c for c in ("store_id", "product_id", "dt") if c in features.columns],
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in MODEL_FEATURES],
        F.col(LABEL).cast("double").alias("label"),
        *[c for c in ("rolling_7_stockout_days",) if c in features.columns],
    )


def train_forecaster(
    train: DataFrame,
    trees: int = 100,
    depth: int = 20,
    seed: int = 42,
    bins: int = 32,
    min_leaf_share: float = 0.001,
) -> PipelineModel:
    """A random forest regressor over the 19 inputs, every input tried at every split.

    Every tree draws its bootstrap sample from all rows. A fitted MLlib forest
    lives on the driver, so its size must not grow with the data: each leaf
    holds at least ``min_leaf_share`` of the rows, which bounds every tree at
    ``2 / min_leaf_share`` nodes whatever the input size.
    """
    inputs = model_inputs(train)
    # Training passes over its rows for every level of the trees, so a few parts are dealt out evenly over all cores.
    cores = train.sparkSession.sparkContext.defaultParallelism
    parts = inputs.rdd.getNumPartitions()
    if parts < 4 * cores:
        inputs = inputs.repartition(-(-parts // cores) * cores)
    assembler = VectorAssembler(inputCols=MODEL_FEATURES, outputCol="features")
    forest = RandomForestRegressor(
        featuresCol="features",
        labelCol="label",
        predictionCol="prediction",
        numTrees=trees,
        maxDepth=depth,
        maxBins=bins,
        seed=seed,
        featureSubsetStrategy="all",
        subsamplingRate=1.0,
        minWeightFractionPerNode=min_leaf_share,
        bootstrap=True,
        # Each row keeps its place in every tree instead of descending from the root again at every level.
        # The places can be computed again, so they are not written to checkpoints.
        cacheNodeIds=True,
        checkpointInterval=-1,
    )
    return Pipeline(stages=[assembler, forest]).fit(inputs)


def save_model(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def feature_importance(model: PipelineModel) -> DataFrame:
    """Impurity importance per input, with a 1-based rank (ties by name)."""
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    importances = model.stages[-1].featureImportances.toArray().tolist()
    rows = list(zip(MODEL_FEATURES, [float(v) for v in importances]))
    df = spark.createDataFrame(rows, "feature string, importance double")
    from pyspark.sql import Window

    return df.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("importance"), "feature")).cast("int")
    )


PREDICTION_COLUMNS = ["store_id", "product_id", "dt", "actual_sales", "predicted_sales", "stockout_risk"]


def predict_demand(model: PipelineModel, test: DataFrame) -> DataFrame:
    """Per test row: next-day actual, the model's prediction, the rule-based risk and the two signals behind it."""
    scored = model.transform(model_inputs(test))
    return scored.select(
        "store_id",
        "product_id",
        "dt",
        F.col("label").alias("actual_sales"),
        F.col("prediction").alias("predicted_sales"),
        stockout_risk(F.col("rolling_7_stockout_days"), F.col("rolling_7_mean")).alias("stockout_risk"),
        "rolling_7_stockout_days",
        "rolling_7_mean",
    )


def rolling_mean_predictions(test: DataFrame) -> DataFrame:
    """Stand-in predictions: the 7-row rolling mean, with its exact frame totals kept."""
    return test.select(
        "store_id",
        "product_id",
        "dt",
        F.col(LABEL).cast("double").alias("actual_sales"),
        F.col("rolling_7_mean").alias("predicted_sales"),
        stockout_risk(F.col("rolling_7_stockout_days"), F.col("rolling_7_mean")).alias("stockout_risk"),
        "rolling_7_stockout_days",
        "rolling_7_mean",
        "rolling_7_sum",
        "rolling_7_rows",
        F.col(LABEL).alias("actual_exact"),
    )


def forecast_metrics(predictions: DataFrame) -> DataFrame:
    """MAE, RMSE, R squared and MAPE (over non-zero actuals) in one aggregation pass."""
    a = F.col("actual_sales")
    p = F.col("predicted_sales")
    err = a - p
    stats = predictions.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sum(err * err).alias("sse"),
        F.var_pop(a).alias("var_a"),
        F.count_if(a != 0).alias("nonzero_rows"),
        F.avg(F.when(a != 0, 100 * F.abs(err) / F.abs(a))).alias("mape_pct"),
    )
    sst = F.col("var_a") * F.col("rows")
    return stats.select(
        "rows",
        "mae",
        "rmse",
        F.when(sst > 0, 1 - F.col("sse") / sst).alias("r2"),
        "nonzero_rows",
        "mape_pct",
    )


def mean_baseline_metrics(train: DataFrame, test: DataFrame) -> DataFrame:
    """MAE and RMSE of always predicting the mean training label (the bar a model must clear)."""
    mean = train.agg(F.avg(F.col(LABEL).cast("double")).alias("m"))
    err = F.col(LABEL).cast("double") - F.col("m")
    return test.crossJoin(mean).agg(F.avg(F.abs(err)).alias("baseline_mae"), F.sqrt(F.avg(err * err)).alias("baseline_rmse"))


def reorder_priority(risk: Column, predicted: Column) -> Column:
    """HIGH needs HIGH risk and demand >= 1.5; MEDIUM needs MEDIUM risk and demand >= 1; HIGH risk below 1.5 is LOW."""
    return (
        F.when((risk == "HIGH") & (predicted >= 1.5), "HIGH")
        .when((risk == "MEDIUM") & (predicted >= 1.0), "MEDIUM")
        .otherwise("LOW")
    )


def risk_explanation(risk: Column, days: Column, mean7: Column) -> Column:
    """One sentence naming the tier and the two signals behind it."""
    return F.concat(
        risk,
        F.lit(" stockout risk: out of stock on "),
        F.coalesce(days, F.lit(0)).cast("string"),
        F.lit(" of the last 7 days, recent demand "),
        F.format_number(F.coalesce(mean7, F.lit(0.0)), 2),
        F.lit(" units per day."),
    )


def recommendations(predictions: DataFrame, products: DataFrame, cover_days: int = 7, how: str = "inner") -> DataFrame:
    """Reorder quantity, priority and explanation per prediction row, with the product hierarchy.

    The quantity is ``max(1, round_half_even(cover_days x predicted))``; when
    the predictions carry exact frame totals, ``cover_days x mean`` is formed
    from them in decimal, so a .5 is a true .5. The product dimension (one
    row per product) is broadcast.
    """
    if "rolling_7_sum" in predictions.columns:
        cover = F.lit(cover_days) * F.col("rolling_7_sum") / F.col("rolling_7_rows").cast("decimal(10,0)")
    else:
        cover = F.lit(float(cover_days)) * F.col("predicted_sales")
    qty = F.greatest(F.bround(cover, 0).cast("double"), F.lit(1.0))
    days = F.col("rolling_7_stockout_days") if "rolling_7_stockout_days" in predictions.columns else F.lit(None)
    mean7 = F.col("rolling_7_mean") if "rolling_7_mean" in predictions.columns else F.col("predicted_sales")
    joined = predictions.join(F.broadcast(products.select("product_id", *HIERARCHY)), "product_id", how)
    return joined.select(
        "store_id",
        "product_id",
        "dt",
        "actual_sales",
        "predicted_sales",
        "stockout_risk",
        *HIERARCHY,
        qty.alias("recommended_reorder_qty"),
        reorder_priority(F.col("stockout_risk"), F.col("predicted_sales")).alias("replenishment_priority"),
        risk_explanation(F.col("stockout_risk"), days, mean7).alias("risk_explanation"),
        *[c for c in ("actual_exact", "rolling_7_sum", "rolling_7_rows") if c in predictions.columns],
    )


RECS_COLUMNS = [
    "store_id",
    "product_id",
    "dt",
    "actual_sales",
    "predicted_sales",
    "stockout_risk",
    *HIERARCHY,
    "recommended_reorder_qty",
    "replenishment_priority",
    "risk_explanation",
]
