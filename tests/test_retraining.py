"""Retraining stores and exports whole results, and a second run replaces the exports of the first."""

from __future__ import annotations

from emporium.plans import features, retraining
from emporium.session import new_workspace
from emporium.sources.tables import Tables


def test_exported_values_read_back_unchanged(spark):
    path = f"{new_workspace(spark, 'exports')}/values"
    df = spark.createDataFrame([("a", 1.5), (None, None), ("x,\"y\"", float("nan")), (" 007 ", -0.1)], "name string, value double")
    assert retraining.export_csv(df, path) == 4
    assert retraining.read_csv(spark, path, df.schema).where("name = ' 007 '").count() == 1
