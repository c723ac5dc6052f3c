"""Scheduled retraining: fit and select every kind of model, store what they find and export it as CSV."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from emporium.plans.anomalies import anomaly_detection
from emporium.plans.features import daily_revenue, monthly_features, monthly_revenue, rfm_features, sales_from_tables
from emporium.plans.forecasting import forecast_inference, forecast_selection
from emporium.plans.segmentation import segment_selection
from emporium.plans.write_back import append_results, run_time
from emporium.session import new_workspace, run_side_by_side
from emporium.sources.csv import read_csv, write_csv
from emporium.sources.sinks import POINTER_FILE, write_text_atomically, written_once
from emporium.sources.tables import Tables


def _fingerprint(df: DataFrame) -> list:
    """Number of rows and the sum of their hashes, which no order of rows changes."""
    return [F.count("*").alias("rows"),
            F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("hashes")]


def export_csv(df: DataFrame, path: str) -> int:
    """Export rows as CSV and read them back; returns the records read. A value that has changed is an error."""
    written = Observation()
    write_csv(df.observe(written, *_fingerprint(df)), path)
    back = read_csv(df.sparkSession, path, df.schema)
    found = back.agg(*_fingerprint(back)).first()
    if found.asDict() != written.get:
        raise ValueError(f"{path} does not hold the rows that were exported")
    return found["rows"]


def retrain(spark: SparkSession, source_dir: str, root: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Train and select forecasters, segmentations and anomaly detectors afresh; one row per exported table.

    The best models, the scaler and their metadata are saved in the run's own folder, the results are appended to their
    tables under ``root/results``. The exports of a run replace those of the run before in one step, when all are written:
    ``current_version(spark, f"{root}/exports")`` names their folder. The mean features of the best segments and the flagged days are exported as details of the best models.
    """
    stamp, run = run_time(run_ts), uuid.uuid4().hex
    t = Tables(spark, source_dir)
    sales = written_once(sales_from_tables(t), "paid-orders")
    months = written_once(monthly_features(monthly_revenue(sales)), "monthly-features")
    people = written_once(rfm_features(sales, t.buyers), "rfm")
    days = written_once(daily_revenue(sales), "daily-revenue")
    models = f"{root}/models/{run}"
    forecasters, segmentations, detectors = run_side_by_side([
        lambda: forecast_selection(months, f"{models}/forecast"),
        lambda: segment_selection(people, f"{models}/segments"),
        lambda: anomaly_detection(days, f"{models}/anomalies")])

    def saved(path: str) -> DataFrame:
        return spark.read.parquet(f"{models}/{path}")

    forecast = written_once(forecast_inference(months, f"{models}/forecast"), "forecast")
    append_results(forecast, f"{root}/results", "sales_forecast", stamp)
    append_results(saved("segments/best_labels"), f"{root}/results", "customer_segments", stamp)
    append_results(saved("anomalies/best_days"), f"{root}/results", "sales_anomalies", stamp)

    exports = {
        "forecasting_model_comparison": forecasters,
        "forecasting_test_predictions_all_models": saved("forecast/predictions"),
        "forecasting_test_predictions_best_model": saved("forecast/best_predictions"),
        "sales_forecast_next_3_months": forecast,
        "segmentation_model_comparison": segmentations,
        "customer_segments_all_models": saved("segments/labels").select("model_name", "customer_unique_id", "cluster_id"),
        "customer_segments_best_model": saved("segments/best_labels"),
        "anomaly_model_comparison": detectors,
        "anomalies_all_models": saved("anomalies/scored_days"),
        "anomalies_best_model": saved("anomalies/best_days"),
    }
    details = {"segment_feature_means": saved("segments/profile"), "flagged_days": saved("anomalies/flagged_days")}
    target = f"{root}/exports/v={run}"
    counts = run_side_by_side([lambda n=n, df=df: (n, export_csv(df, f"{target}/{n}")) for n, df in (exports | details).items()])
    write_text_atomically(spark, f"{root}/exports/{POINTER_FILE}", target)
    return spark.createDataFrame([c for c in counts if c[0] in exports], "export_name string, rows_exported long")


def ml_retraining_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return retrain(spark, source_dir, new_workspace(spark, "retraining"))
