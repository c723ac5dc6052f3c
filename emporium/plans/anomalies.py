"""Anomalous days in the daily revenue series: z-score and isolation-forest detectors.

Detection compares both detectors by how close their anomaly ratio is to 2%,
saves the choice (and the forest with its cut-off) and writes the scored
days; inference reloads the choice and scores the current series with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.isolation_forest import cutoff, fit_forest, score_rows
from emporium.plans.features import (TARGET_RATIO, anomaly_summary, daily_revenue, sales_from_tables,
                                     zscore_anomalies)
from emporium.plans.segmentation import save_json, load_json
from emporium.session import new_workspace
from emporium.sources.tables import Tables

FOREST_TREES = 200
FOREST_SAMPLE = 256
CONTAMINATION = 0.02
SEED = 42
DETECTOR_ORDER = ("zscore", "isolation_forest")


def isolation_forest_days(daily: DataFrame, n_trees: int = FOREST_TREES, sample_size: int = FOREST_SAMPLE,
                          contamination: float = CONTAMINATION, seed: int = SEED):
    """Score each day with a forest fitted on the series; flag scores above the (1 - contamination) percentile.

    Returns the scored days (date, revenue, score, is_anomaly), the node
    table, the per-tree sample size and the cut-off.
    """
    nodes, psi = fit_forest(daily, ["date"], ["revenue"], n_trees, sample_size, seed)
    nodes = nodes.cache()
    scored = score_rows(daily.select("date", "revenue"), nodes, psi, ["revenue"]).cache()
    cut = cutoff(scored, contamination)
    flagged = scored.withColumn("is_anomaly", (F.col("score") > F.lit(cut)).cast("int"))
    return flagged, nodes, psi, cut


def score_with_forest(daily: DataFrame, nodes: DataFrame, psi: int, cut: float) -> DataFrame:
    scored = score_rows(daily.select("date", "revenue"), nodes, psi, ["revenue"])
    return scored.withColumn("is_anomaly", (F.col("score") > F.lit(cut)).cast("int"))


def anomaly_detection(daily: DataFrame, workspace: str, threshold: float = 2.5) -> DataFrame:
    """Run both detectors, pick the ratio nearest 2% (ties to z-score) and save the choice.

    Writes all scored days of both detectors, the best detector's days and
    flagged days, the forest nodes and the metadata under ``workspace``.
    """
    spark = daily.sparkSession
    daily = daily.cache()
    z = zscore_anomalies(daily, threshold).withColumn("model_name", F.lit("zscore"))
    forest_days, nodes, psi, cut = isolation_forest_days(daily)
    forest_days = forest_days.withColumn("model_name", F.lit("isolation_forest"))
    both = z.unionByName(forest_days, allowMissingColumns=True)
    both.write.mode("errorifexists").parquet(f"{workspace}/scored_days")
    both = spark.read.parquet(f"{workspace}/scored_days")
    nodes.write.mode("errorifexists").parquet(f"{workspace}/forest")
    summary = anomaly_summary(both.where("model_name = 'zscore'"), "zscore").unionByName(
        anomaly_summary(both.where("model_name = 'isolation_forest'"), "isolation_forest"))
    rows = summary.collect()
    losses = {r.model_name: abs(r.anomaly_ratio - TARGET_RATIO) for r in rows}
    best = min(DETECTOR_ORDER, key=lambda name: (losses[name], DETECTOR_ORDER.index(name)))
    best_days = both.where(F.col("model_name") == best)
    best_days.write.mode("errorifexists").parquet(f"{workspace}/best_days")
    best_days.where("is_anomaly = 1").write.mode("errorifexists").parquet(f"{workspace}/flagged_days")
    save_json(spark, f"{workspace}/metadata", {"best_model_name": best, "threshold": threshold,
                                                "forest_sample_size": psi, "forest_cutoff": cut})
    daily.unpersist()
    return summary.withColumn("is_best", F.col("model_name") == F.lit(best))


def anomaly_inference(daily: DataFrame, workspace: str) -> DataFrame:
    """Score the current series with the saved detector: rows of the anomaly result table."""
    spark = daily.sparkSession
    meta = load_json(spark, f"{workspace}/metadata")
    name = meta.get("best_model_name")
    if name == "zscore":
        out = zscore_anomalies(daily, float(meta.get("threshold", 2.5)))
    elif name == "isolation_forest":
        nodes = spark.read.parquet(f"{workspace}/forest")
        out = score_with_forest(daily, nodes, int(meta["forest_sample_size"]), float(meta["forest_cutoff"]))
    else:
        raise ValueError(f"unknown anomaly detector saved: {name!r}")
    return out.select("date", "revenue", "is_anomaly", F.lit(name).alias("model_name"))


# --------------------------------------------------------------------------- jobs over a source folder

def _daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_revenue(sales_from_tables(Tables(spark, source_dir)))


def isolation_forest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    days, _, _, _ = isolation_forest_days(_daily(spark, source_dir))
    return days


def anomaly_detection_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return anomaly_detection(_daily(spark, source_dir), new_workspace(spark, "anomalies"))


def anomaly_inference_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from emporium.plans.write_back import append_results
    daily = _daily(spark, source_dir)
    workspace = new_workspace(spark, "anomalies")
    anomaly_detection(daily, workspace)
    out = anomaly_inference(daily, workspace)
    append_results(out, f"{workspace}/results", "sales_anomalies")
    return out
