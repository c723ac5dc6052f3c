"""Odd numbers and messages, run stamps, and streams over tables of several files."""

from __future__ import annotations

import datetime as dt

from emporium.functions.cleaning import as_double, truncating_int
from emporium.plans.write_back import append_results
from emporium.session import new_workspace
from emporium.sources.messages import is_json_object


def test_only_plain_decimals_are_numbers(spark):
    texts = ["9", "-1.5", ".5", "2.", "1e3", "9d", "1.5f", "0x1p3", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(as_double("t"), truncating_int("t")).collect()
    assert [tuple(r) for r in rows] == [(9.0, 9), (-1.5, -1), (0.5, 0), (2.0, 2), (1000.0, 1000)] + [(None, None)] * 5


def test_text_after_an_object_is_no_object(spark):
    texts = ['{"a":"1"}', '{"a":"1"} \n', '{"a":"1"} x', '{"a":', "[1]"]
    rows = spark.createDataFrame([(t,) for t in texts], "value string").select(is_json_object("value")).collect()
    assert [r[0] for r in rows] == [True, True, False, False, False]


def test_same_stamp_counts_each_run_alone(spark):
    root, stamp = new_workspace(spark, "stamps"), dt.datetime(2021, 5, 1, 10, 0, 0, 250_000)
    rows = spark.sql("select date'2021-01-01' date, 1.0D revenue, 1 is_anomaly, 'zscore' model_name")
    assert [append_results(rows, root, "sales_anomalies", stamp) for _ in range(2)] == [1, 1]
    assert {r.created_at for r in spark.read.parquet(f"{root}/sales_anomalies").collect()} == {stamp}
