"""Keep the gold fact current while bronze grows from the stream.

After each bronze micro-batch is written, silver and the fact are rebuilt from
every bronze row written so far (batches up to this one) and published as a
new version named after the batch; the pointer swap makes each refresh visible
at once, and a replayed batch publishes another version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.plans.bulk import FACT_PARTITION
from emporium.plans.warehouse import build_fact
from emporium.sources.sinks import publish_version, read_published
from emporium.sources.messages import TOPIC_FIELDS
from emporium.streaming.bronze import read_bronze_entity, write_bronze_batch


def bronze_order_tables(spark: SparkSession, bronze_root: str, upto_batch: int | None = None) -> dict[str, DataFrame]:
    """The four bronze order tables (source columns only), optionally up to a batch id."""
    out = {}
    for topic, name in (("topic_orders", "order_headers"), ("topic_order_items", "order_lines"),
                        ("topic_order_payments", "payments"), ("topic_order_reviews", "reviews")):
        df = read_bronze_entity(spark, bronze_root, topic)
        if upto_batch is not None:
            df = df.where(F.col("batch_id") <= upto_batch)
        out[name] = df.select(*[f.name for f in TOPIC_FIELDS[topic]])
    return out


def refresh_gold(spark: SparkSession, bronze_root: str, gold_root: str, batch_id: int) -> str:
    t = bronze_order_tables(spark, bronze_root, batch_id)
    fact = build_fact(t["order_headers"], t["order_lines"], t["payments"], t["reviews"], keyed=False)
    fact = fact.withColumn(FACT_PARTITION, (F.col("purchase_date_key") / 100).cast("int"))
    return publish_version(fact, f"{gold_root}/fact_order_items", sort_key=("order_id", "order_item_id"),
                           partition_by=(FACT_PARTITION,), version=f"batch-{batch_id:012d}-{uuid.uuid4().hex[:8]}")


def gold_writer(bronze_root: str, gold_root: str):
    """A ``foreachBatch`` function: write bronze, then refresh gold from all bronze so far."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_bronze_batch(batch, batch_id, bronze_root)
        refresh_gold(batch.sparkSession, bronze_root, gold_root, batch_id)
    return write


def start_gold(messages: DataFrame, bronze_root: str, gold_root: str, checkpoint: str, available_now: bool = True,
               processing_time: str = "60 seconds"):
    writer = messages.writeStream.foreachBatch(gold_writer(bronze_root, gold_root)) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_gold_fact(spark: SparkSession, gold_root: str) -> DataFrame:
    return read_published(spark, f"{gold_root}/fact_order_items").drop(FACT_PARTITION)
