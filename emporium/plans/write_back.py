"""Append ML results to their result tables, stamped with one run time.

The three result tables keep every run: a rerun appends again with its own
``created_at``. Each table is created with its declared schema when absent.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.plans.features import (daily_revenue, monthly_features, monthly_revenue, rfm_features,
                                     sales_from_tables, standardize, zscore_anomalies)
from emporium.plans.forecasting import fit_and_predict, recursive_forecast
from emporium.plans.segmentation import assign_segments, load_scaler, save_scaler
from emporium.session import new_workspace
from emporium.sources.sinks import path_exists
from emporium.sources.tables import Tables

RESULT_SCHEMAS = {
    "sales_forecast": T.StructType([
        T.StructField("forecast_month", T.DateType()), T.StructField("forecast_month_date", T.DateType()),
        T.StructField("predicted_revenue", T.DoubleType()), T.StructField("best_model_name", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType())]),
    "customer_segments": T.StructType([
        T.StructField("customer_unique_id", T.StringType()), T.StructField("recency", T.IntegerType()),
        T.StructField("frequency", T.IntegerType()), T.StructField("monetary", T.DoubleType()),
        T.StructField("avg_order_value", T.DoubleType()), T.StructField("cluster_id", T.IntegerType()),
        T.StructField("best_model_name", T.StringType()), T.StructField("created_at", T.TimestampNTZType())]),
    "sales_anomalies": T.StructType([
        T.StructField("date", T.DateType()), T.StructField("revenue", T.DoubleType()),
        T.StructField("is_anomaly", T.IntegerType()), T.StructField("model_name", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType())]),
}


def run_time(now: dt.datetime | None = None) -> dt.datetime:
    """The run stamp as given, or the current time in whole seconds."""
    return now or dt.datetime.now().replace(microsecond=0)


def append_results(df: DataFrame, root: str, table: str, run_ts: dt.datetime | None = None) -> int:
    """Append ``df`` to ``root/table`` with only the table's columns plus ``created_at``; returns rows appended."""
    spark = df.sparkSession
    schema = RESULT_SCHEMAS[table]
    stamp = run_time(run_ts)
    path = f"{root.rstrip('/')}/{table}"
    if not path_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("append").parquet(path)
    cols = [F.col(f.name).cast(f.dataType) for f in schema.fields if f.name != "created_at"]
    out = df.select(*cols, F.lit(stamp).cast(T.TimestampNTZType()).alias("created_at"))
    written = Observation()
    out.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(path)
    return written.get["rows"]


def ml_write_back(spark: SparkSession, source_dir: str, root: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Forecast, segment and anomaly results appended to their three tables; one row per table."""
    stamp = run_time(run_ts)
    t = Tables(spark, source_dir)
    sales = sales_from_tables(t)
    features = monthly_features(monthly_revenue(sales))
    model, _ = fit_and_predict(features, "linear_regression")
    forecast = recursive_forecast(features, model, 3).select(
        F.col("forecast_month_date").alias("forecast_month"), "forecast_month_date", "predicted_revenue",
        F.lit("linear_regression").alias("best_model_name"))
    rfm = rfm_features(sales, t.buyers)
    _, stats = standardize(rfm)
    run_dir = f"{root}/runs/{stamp:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    save_scaler(stats, run_dir)
    segments = assign_segments(rfm, load_scaler(spark, run_dir))
    anomalies = zscore_anomalies(daily_revenue(sales), 2.5).withColumn("model_name", F.lit("zscore"))
    counts = [(name, append_results(df, root, name, stamp), stamp) for name, df in (
        ("sales_forecast", forecast), ("customer_segments", segments), ("sales_anomalies", anomalies))]
    return spark.createDataFrame(counts, "table_name string, rows_appended long, created_at timestamp_ntz")


def ml_write_back_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ml_write_back(spark, source_dir, new_workspace(spark, "ml-results"))
