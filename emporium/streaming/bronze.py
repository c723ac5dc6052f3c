"""Stream the order messages into four typed, append-only bronze tables.

Each micro-batch is written by ``foreachBatch`` under ``batch_id=N`` folders
with overwrite, so a batch replayed after a crash (written but not yet
committed in the checkpoint) replaces its own output instead of adding to
it. Progress is recorded by the checkpoint only after the batch returns.
Unreadable messages go to a rejects table with their reason, and each
batch logs how many rows it wrote per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.session import run_side_by_side
from emporium.sources.messages import TOPIC_ENTITY, TOPIC_FIELDS, TOPICS, bronze_rows
from emporium.sources.sinks import has_data_files

REJECTS = "_rejects"
BATCH_LOG = "_batch_log"

REJECT_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType()), T.StructField("batch_id", T.LongType())])

LOG_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("row_count", T.LongType()),
    T.StructField("batch_id", T.LongType())])


def bronze_schema(topic: str) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.spark_type) for f in TOPIC_FIELDS[topic]] + [
        T.StructField("src_partition", T.IntegerType()), T.StructField("src_offset", T.LongType()),
        T.StructField("src_timestamp", T.TimestampNTZType()), T.StructField("batch_id", T.LongType())])


def write_bronze_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Write one micro-batch: typed rows per entity, rejects and the batch log, all keyed by ``batch_id``."""
    spark = batch.sparkSession
    batch = batch.persist()

    def write_topic(topic: str) -> tuple[str, int, DataFrame]:
        rows = bronze_rows(batch, topic).persist()
        names = [f.name for f in TOPIC_FIELDS[topic]]
        accepted = rows.where(F.col("_reject").isNull()).select(
            *names, F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"),
            F.col("timestamp").alias("src_timestamp"))
        path = f"{root}/{TOPIC_ENTITY[topic]}/batch_id={batch_id}"
        accepted.sortWithinPartitions("src_partition", "src_offset").write.mode("overwrite").parquet(path)
        return topic, spark.read.schema(bronze_schema(topic)).parquet(path).count(), rows

    written = run_side_by_side([lambda t=t: write_topic(t) for t in TOPICS])
    rejects = [rows.where(F.col("_reject").isNotNull()).select(
        "topic", "partition", "offset", "value", F.col("_reject").alias("reason")) for _, _, rows in written]
    all_rejects = rejects[0]
    for r in rejects[1:]:
        all_rejects = all_rejects.unionByName(r)
    all_rejects.write.mode("overwrite").parquet(f"{root}/{REJECTS}/batch_id={batch_id}")
    log = [(t, n) for t, n, _ in written if n]
    spark.createDataFrame(log, "topic string, row_count long").coalesce(1).write.mode(
        "overwrite").parquet(f"{root}/{BATCH_LOG}/batch_id={batch_id}")
    for _, _, rows in written:
        rows.unpersist()
    batch.unpersist()


def bronze_writer(root: str):
    """A ``foreachBatch`` function writing bronze under ``root``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_bronze_batch(batch, batch_id, root)
    return write


def start_bronze(messages: DataFrame, root: str, checkpoint: str, available_now: bool = True,
                 processing_time: str = "10 seconds", query_name: str | None = None):
    """Start the bronze stream; ``available_now`` processes what is there and stops."""
    writer = messages.writeStream.foreachBatch(bronze_writer(root)).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_bronze_entity(spark: SparkSession, root: str, topic: str) -> DataFrame:
    path = f"{root}/{TOPIC_ENTITY[topic]}"
    if not has_data_files(spark, path):
        return spark.createDataFrame([], bronze_schema(topic))
    return spark.read.schema(bronze_schema(topic)).option("basePath", path).parquet(path)


def read_rejects(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/{REJECTS}"
    if not has_data_files(spark, path):
        return spark.createDataFrame([], REJECT_SCHEMA)
    return spark.read.schema(REJECT_SCHEMA).option("basePath", path).parquet(path)


def read_batch_log(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/{BATCH_LOG}"
    if not has_data_files(spark, path):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).option("basePath", path).parquet(path)


def bronze_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows written and rejected per topic."""
    written = [(t, read_bronze_entity(spark, root, t).count()) for t in TOPICS]
    rejected = {r.topic: r.n for r in read_rejects(spark, root).groupBy("topic").agg(F.count("*").alias("n"))
                .collect()}
    return spark.createDataFrame([(t, n, rejected.get(t, 0)) for t, n in written],
                                 "topic string, rows_written long, rows_rejected long")
