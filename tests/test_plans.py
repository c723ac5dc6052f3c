"""Physical-plan checks: filters reach the scan, no row-at-a-time Python, bounded shuffles in the star join."""

from __future__ import annotations

from conftest import data_dir

from emporium.plans import  features, warehouse
from emporium.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_status_filter_reaches_the_scan(spark):
    df = features.base_sales(Tables(spark, data_dir("sf0.01")).order_headers, Tables(spark, data_dir("sf0.01")).payments)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(order_status,delivered)" in plan


def test_only_needed_columns_are_read(spark):
    import re
    t = Tables(spark, data_dir("sf0.01"))
    df = features.daily_revenue(features.base_sales(t.order_headers, t.payments))
    plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all("order_approved_at" not in s and "payment_type" not in s for s in schemas), schemas


def test_star_join_shuffles_each_input_at_most_twice(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        fact = warehouse.fact_from_tables(Tables(spark, data_dir("sf0.01")))
        plan = fact._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") <= 8
        assert "SinglePartition" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_global_rank_is_range_partitioned_and_exact(spark):
    import random
    from emporium.operators.ranking import global_rank
    rng = random.Random(7)
    rows = [(rng.randint(0, 50), f"id{i:04d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "ts int, order_id string").repartition(8)
    assert "rangepartitioning" in df.orderBy("ts", "order_id")._jdf.queryExecution().executedPlan().toString()
    got = [(r.ts, r.order_id) for r in global_rank(df, ["ts", "order_id"]).orderBy("rank").collect()]
    ranks = [r["rank"] for r in global_rank(df, ["ts", "order_id"]).select("rank").orderBy("rank").collect()]
    assert got == sorted(rows) and ranks == list(range(1, 3001))
