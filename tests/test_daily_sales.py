"""The live daily table against a batch calculation, for one batch, for many in mixed order, and after a restart."""

from __future__ import annotations

from compare import assert_rows_equal, rows_of_spark
from pyspark.sql import Window
from pyspark.sql import functions as F

from emporium.session import new_workspace
from emporium.sources.messages import bronze_rows, file_stream
from emporium.sources.tables import Tables
from emporium.streaming.daily_sales import DAILY, daily_totals, read_daily_sales, start_daily_sales, stream_daily_sales_job


def expected(messages):
    def first(topic, *key):
        order = Window.partitionBy(*key).orderBy("timestamp", "partition", "offset")
        return bronze_rows(messages, topic).where("_reject is null and order_id <> ''").withColumn("n", F.row_number().over(order)).where("n = 1")

    items = first("topic_order_items", "order_id", "order_item_id").selectExpr(
        "order_id", "if(isnan(price), 0, price) + if(isnan(freight_value), 0, freight_value) as amount")
    orders = first("topic_orders", "order_id").selectExpr("order_id", "date(order_purchase_timestamp) as purchase_date")
    return orders.join(items, "order_id").groupBy("purchase_date").agg(
        F.countDistinct("order_id").alias("orders"), F.count("*").alias("items"), F.sum("amount").alias("revenue"))


def test_one_batch(spark, tiny_dir):
    assert_rows_equal(rows_of_spark(stream_daily_sales_job(spark, tiny_dir)), rows_of_spark(expected(Tables(spark, tiny_dir).topic_messages)))


def test_batches_in_mixed_order_and_a_restart(spark, odd_dir):
    messages, root = Tables(spark, odd_dir).topic_messages, new_workspace(spark, "cut-stream")
    parts = messages.withColumn("part", F.pmod(F.xxhash64("offset", "topic"), F.lit(4)))
    for turn in range(2):  # the second start goes on where the first one stopped
        parts.where(F.col("part").isin(2 * turn, 2 * turn + 1)).repartition("part").drop("part").write.mode("append").parquet(f"{root}/in")
        start_daily_sales(file_stream(spark, f"{root}/in", max_files_per_trigger=1), f"{root}/daily", f"{root}/checkpoint").awaitTermination()
    assert_rows_equal(rows_of_spark(read_daily_sales(spark, f"{root}/daily")), rows_of_spark(expected(messages)))


def test_days_are_summed_before_they_meet_in_one_task(spark, capsys):
    parts = spark.createDataFrame([(None, 1, 2, 3.0), (None, -1, -2, -3.0)], DAILY)
    totals = daily_totals(parts)
    assert totals.count() == 0 and totals.rdd.getNumPartitions() == 1
    totals.explain()
    assert "Coalesce" not in capsys.readouterr().out
