"""Revenue forecasting with MLlib regressors over the monthly feature rows.

Models are fitted on the chronological training part of each series and
scored on the hold-out part. With series keys, one model is fitted on the
pooled rows of all series. The recursive forecast keeps one state row per
series and advances every series together, a step at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.plans.features import (FORECAST_FEATURES,
                                     monthly_features, monthly_features_from_tables, monthly_revenue,
                                     sales_from_tables, state_monthly_features, time_split)
from emporium.plans.segmentation import save_json, load_json
from emporium.session import new_workspace
from emporium.sources.sinks import written_once
from emporium.sources.tables import Tables

SEED = 42
MODEL_ORDER = ("linear_regression", "random_forest", "gradient_boosting")


def _assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=list(FORECAST_FEATURES), outputCol="features")


def linear_estimator() -> Pipeline:
    """Ordinary least squares, no penalty, solved by the normal equations."""
    lr = LinearRegression(featuresCol="features", labelCol="revenue", solver="normal", regParam=0.0,
                          elasticNetParam=0.0, standardization=False)
    return Pipeline(stages=[_assembler(), lr])


def forest_estimator(num_trees: int = 300, max_depth: int = 8, min_per_leaf: int = 2, seed: int = SEED) -> Pipeline:
    """Random forest: every feature at each split, at least ``min_per_leaf`` rows per leaf."""
    rf = RandomForestRegressor(featuresCol="features", labelCol="revenue", numTrees=num_trees, maxDepth=max_depth,
                               minInstancesPerNode=min_per_leaf, featureSubsetStrategy="all", seed=seed,
                               maxBins=64)
    return Pipeline(stages=[_assembler(), rf])


def boosted_estimator(rounds: int = 300, rate: float = 0.03, max_depth: int = 3, seed: int = SEED) -> Pipeline:
    """Gradient-boosted regression trees with squared loss."""
    gbt = GBTRegressor(featuresCol="features", labelCol="revenue", maxIter=rounds, stepSize=rate,
                       maxDepth=max_depth, seed=seed, maxBins=64)
    return Pipeline(stages=[_assembler(), gbt])


ESTIMATORS: dict[str, Callable[[], Pipeline]] = {
    "linear_regression": linear_estimator,
    "random_forest": forest_estimator,
    "gradient_boosting": boosted_estimator,
}


def split_rows(features: DataFrame, keys: Sequence[str] = (), test_size: float = 0.2) -> tuple[DataFrame, DataFrame]:
    labelled = time_split(features, test_size, keys)
    return labelled.where(F.col("split") == "train"), labelled.where(F.col("split") == "test")


def holdout_predictions(model: PipelineModel, test: DataFrame, model_name: str,
                        keys: Sequence[str] = ()) -> DataFrame:
    """The hold-out table: month, actual, time index, model name and prediction."""
    return model.transform(test).select(*keys, "month", F.col("revenue").alias("actual"), "time_idx",
                                        F.lit(model_name).alias("model_name"), "prediction")


def fit_and_predict(features: DataFrame, model_name: str, keys: Sequence[str] = ()) -> tuple[PipelineModel, DataFrame]:
    train, test = split_rows(features, keys)
    estimator = ESTIMATORS[model_name]()
    regressor = estimator.getStages()[-1]
    if regressor.hasParam("maxBins"):  # a bin for each training row, so that trees can split between any two
        regressor.setMaxBins(max(2, train.count()))
    model = estimator.fit(train)
    return model, holdout_predictions(model, test, model_name, keys)


# --------------------------------------------------------------------------- metrics

def regression_metrics(preds: DataFrame) -> DataFrame:
    """MAE, RMSE, R squared (null when the actuals do not vary) and rows scored, per model."""
    means = preds.groupBy("model_name").agg(F.avg("actual").alias("_mean"))
    err = F.col("actual") - F.col("prediction")
    # One row per model: bounded by the number of models.
    joined = preds.join(F.broadcast(means), "model_name")
    agg = joined.groupBy("model_name").agg(
        F.avg(F.abs(err)).alias("mae"), F.avg(err * err).alias("_mse"), F.sum(err * err).alias("_sse"),
        F.sum((F.col("actual") - F.col("_mean")) ** 2).alias("_sst"), F.count("*").alias("n"))
    r2 = F.when(F.col("_sst") != 0, 1.0 - F.col("_sse") / F.col("_sst"))
    return agg.select("model_name", "mae", F.sqrt("_mse").alias("rmse"), r2.alias("r2"), "n")


def metrics_long(metrics: DataFrame) -> DataFrame:
    """One row per model and metric (mae, rmse, r2); a null metric keeps its row."""
    return metrics.unpivot("model_name", ["mae", "rmse", "r2"], "metric", "value")


# --------------------------------------------------------------------------- recursive forecast

@dataclass(frozen=True)
class LinearCoefficients:
    """A fixed linear model over the forecasting features: intercept + sum(coef * feature)."""
    intercept: float
    coefficients: tuple[float, ...]

    def predict(self, df: DataFrame) -> DataFrame:
        pred = F.lit(float(self.intercept))
        for name, c in zip(FORECAST_FEATURES, self.coefficients):
            pred = pred + F.lit(float(c)) * F.col(name).cast("double")
        return df.withColumn("prediction", pred)


def _predictor(model) -> Callable[[DataFrame], DataFrame]:
    if isinstance(model, LinearCoefficients):
        return model.predict
    return lambda df: model.transform(df).drop("features")


def recursive_forecast(features: DataFrame, model, horizon: int = 3, keys: Sequence[str] = ()) -> DataFrame:
    """Forecast ``horizon`` months per series, each prediction becoming the next month's first lag.

    Starts from each series' last feature row. The state is one row per
    series; each step predicts, then shifts the lags.
    """
    if features.isEmpty():
        raise ValueError("recursive forecast needs at least one monthly feature row")
    predict = _predictor(model)
    last = features.groupBy(*keys).agg(F.max_by(F.struct(*features.columns), F.col("month_date")).alias("_r")) \
        .select("_r.*")
    state = last.select(*keys, F.col("month_date").alias("_base"), F.col("time_idx").alias("_base_idx"),
                        F.col("revenue").alias("lag_1"), F.col("lag_1").alias("lag_2"),
                        F.col("lag_2").alias("lag_3"))
    steps = []
    for h in range(1, horizon + 1):
        month_date = F.add_months(F.col("_base"), h)
        rows = state.select(*keys, "_base", "_base_idx", "lag_1", "lag_2", "lag_3",
                            F.lit(h).alias("horizon_step"), month_date.alias("forecast_month_date"),
                            (F.col("_base_idx") + h).cast("int").alias("time_idx"),
                            F.month(month_date).alias("month_num"))
        scored = predict(rows).withColumnRenamed("prediction", "predicted_revenue")
        steps.append(scored.select(*keys, "horizon_step", "forecast_month_date", "predicted_revenue"))
        state = scored.select(*keys, "_base", "_base_idx", F.col("predicted_revenue").alias("lag_1"),
                              F.col("lag_1").alias("lag_2"), F.col("lag_2").alias("lag_3"))
    out = steps[0]
    for s in steps[1:]:
        out = out.unionByName(s)
    return out.select(*keys, F.col("horizon_step").cast("int"),
                      F.date_format("forecast_month_date", "yyyy-MM").alias("forecast_month"),
                      "forecast_month_date", "predicted_revenue")


# --------------------------------------------------------------------------- selection and persistence

def forecast_selection(features: DataFrame, workspace: str) -> DataFrame:
    """Fit the three forecasters, rank by hold-out RMSE (ties to the earlier model) and save the best.

    Writes all hold-out predictions, the best model's predictions, the best
    fitted pipeline and its metadata under ``workspace``.
    """
    from concurrent.futures import ThreadPoolExecutor

    spark = features.sparkSession
    features = features.persist()
    # The three fits are independent: submit them together and let Spark run their jobs side by side.
    with ThreadPoolExecutor(max_workers=len(MODEL_ORDER)) as pool:
        fitted = list(pool.map(lambda name: fit_and_predict(features, name), MODEL_ORDER))
    models = {name: model for name, (model, _) in zip(MODEL_ORDER, fitted)}
    preds = [p for _, p in fitted]
    all_preds = preds[0]
    for p in preds[1:]:
        all_preds = all_preds.unionByName(p)
    all_preds.write.mode("errorifexists").parquet(f"{workspace}/predictions")
    all_preds = spark.read.parquet(f"{workspace}/predictions")
    metrics = regression_metrics(all_preds)
    order = F.create_map(*[x for i, n in enumerate(MODEL_ORDER) for x in (F.lit(n), F.lit(i))])
    # Three rows: the ranking window is tiny.
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("rmse"), order[F.col("model_name")]))
    board = metrics.withColumn("rank", rank.cast("int")).withColumn("is_best", F.col("rank") == 1) \
        .select("model_name", "mae", "rmse", "r2", "rank", "is_best")
    best = board.where("is_best").first()
    all_preds.where(F.col("model_name") == best.model_name).write.mode("errorifexists").parquet(
        f"{workspace}/best_predictions")
    models[best.model_name].write().save(f"{workspace}/model")
    save_json(spark, f"{workspace}/metadata", {"best_model_name": best.model_name, "mae": best.mae,
                                                "rmse": best.rmse, "r2": best.r2})
    features.unpersist()
    return board


def load_forecaster(spark: SparkSession, workspace: str) -> tuple[PipelineModel, str]:
    meta = load_json(spark, f"{workspace}/metadata")
    return PipelineModel.load(f"{workspace}/model"), meta["best_model_name"]


def forecast_inference(features: DataFrame, workspace: str, horizon: int = 3) -> DataFrame:
    """Forecast with the saved best model, tagged with its name."""
    model, name = load_forecaster(features.sparkSession, workspace)
    out = recursive_forecast(features, model, horizon)
    return out.select(F.col("forecast_month_date").alias("forecast_month"), "forecast_month_date",
                      "predicted_revenue", F.lit(name).alias("best_model_name"))


def forecast_curve(monthly: DataFrame, features: DataFrame, horizon: int = 3) -> DataFrame:
    """Actual monthly revenue followed by the linear forecast with a +/- 1.96 x RMSE band."""
    model, preds = fit_and_predict(features, "linear_regression")
    rmse = regression_metrics(preds).select("rmse").scalar()
    fc = recursive_forecast(features, model, horizon)
    actual = monthly.select("month_date", F.lit("actual").alias("kind"), "revenue",
                            F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"))
    band = F.lit(1.96) * rmse
    ahead = fc.select(F.col("forecast_month_date").alias("month_date"), F.lit("forecast").alias("kind"),
                      F.col("predicted_revenue").alias("revenue"),
                      (F.col("predicted_revenue") - band).alias("lower"),
                      (F.col("predicted_revenue") + band).alias("upper"))
    return actual.unionByName(ahead)


def state_revenue_forecast(state_features: DataFrame, horizon: int = 3) -> DataFrame:
    """One least-squares model on the pooled training rows of all states, then each state's forecast."""
    keys = ["customer_state"]
    train, _ = split_rows(state_features, keys)
    model = linear_estimator().fit(train)
    return recursive_forecast(state_features, model, horizon, keys).select(
        "customer_state", "horizon_step", "forecast_month_date", "predicted_revenue")


# --------------------------------------------------------------------------- jobs over a source folder

def _features(spark: SparkSession, source_dir: str) -> DataFrame:
    return written_once(monthly_features_from_tables(Tables(spark, source_dir)), "monthly-features")


def forecast_linear_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return fit_and_predict(_features(spark, source_dir), "linear_regression")[1]


def forecast_forest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return fit_and_predict(_features(spark, source_dir), "random_forest")[1]


def forecast_boosted_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return fit_and_predict(_features(spark, source_dir), "gradient_boosting")[1]


def regression_metrics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return regression_metrics(forecast_linear_job(spark, source_dir))


def metrics_long_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics_long(regression_metrics_job(spark, source_dir))


def forecast_selection_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast_selection(_features(spark, source_dir), new_workspace(spark, "forecast-selection"))


def recursive_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    features = _features(spark, source_dir)
    model, _ = fit_and_predict(features, "linear_regression")
    return recursive_forecast(features, model, 3)


def forecast_inference_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from emporium.plans.write_back import append_results
    features = _features(spark, source_dir)
    workspace = new_workspace(spark, "forecast")
    forecast_selection(features, workspace)
    out = forecast_inference(features, workspace)
    append_results(out, f"{workspace}/results", "sales_forecast")
    return out


def forecast_curve_job(spark: SparkSession, source_dir: str) -> DataFrame:
    monthly = written_once(monthly_revenue(sales_from_tables(Tables(spark, source_dir))), "monthly-revenue")
    return forecast_curve(monthly, monthly_features(monthly))


def state_revenue_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return state_revenue_forecast(written_once(state_monthly_features(sales_from_tables(t), t.buyers), "state-features"))
