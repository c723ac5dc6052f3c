"""Live sales per purchase day, from orders and their items as they stream in.

The state of an order holds its day and its items, each with the place of the message it came from. Items wait
there for their order, and an order for its items, for as long as it takes. The earliest message for an order or
an item counts, so one that turns up late replaces what a later one had said. After each batch an order passes on
only what it changed, and the daily table is the one of the batch before plus these changes. However the stream
is cut, the table is the same.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from emporium.session import DISK_STATE, new_workspace, session_settings
from emporium.sources.messages import bronze_rows
from emporium.sources.sinks import _fs

DAILY = "purchase_date date, orders long, items long, revenue double"


def sales_messages(messages: DataFrame) -> DataFrame:
    """Readable orders with their day, and readable items with their number and amount."""
    arrival = [F.unix_micros(F.col("timestamp").cast("timestamp")).alias("sent"), "partition", "offset"]
    amount = sum(F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0)) for c in ("price", "freight_value"))
    orders = bronze_rows(messages, "topic_orders").select(
        "order_id", *arrival, F.to_date("order_purchase_timestamp").cast("string").alias("day"), F.lit(0).alias("item"), F.lit(0.0).alias("amount"), "_reject")
    items = bronze_rows(messages, "topic_order_items").select(
        "order_id", *arrival, F.lit(None).cast("string").alias("day"), F.col("order_item_id").alias("item"), amount.alias("amount"), "_reject")
    return orders.unionByName(items).where("_reject is null and order_id <> ''").drop("_reject")


def counted(order: dict) -> tuple | None:
    """What an order adds to its day: nothing until both it and an item are there."""
    if not order["day"] or not order["items"]:
        return None
    return order["day"][1], len(order["items"]), sum(amount for _, amount in order["items"].values())


def update_order(key: tuple[str], batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    order = json.loads(state.get[0]) if state.exists else {"day": None, "items": {}}
    before = counted(order)
    for batch in batches:
        for row in batch.itertuples(index=False):
            place = [int(row.sent), int(row.partition), int(row.offset)]
            if row.day is not None:
                if not order["day"] or place < order["day"][0]:
                    order["day"] = [place, row.day]
            elif (known := order["items"].get(str(row.item))) is None or place < known[0]:
                order["items"][str(row.item)] = [place, float(row.amount)]
    state.update((json.dumps(order),))
    after = counted(order)
    if before != after:
        changes = [(sales[0], sign, sign * sales[1], sign * sales[2]) for sign, sales in ((-1, before), (1, after)) if sales]
        yield pd.DataFrame(changes, columns=["day", "orders", "items", "revenue"])


def _finished_batches(spark: SparkSession, root: str) -> dict[int, str]:
    fs, folder = _fs(spark, root)
    if not fs.exists(folder):
        return {}
    found = [status.getPath() for status in fs.listStatus(folder) if status.getPath().getName().startswith("batch=")]
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return {int(path.getName().split("=")[1]): path.toString() for path in found if fs.exists(done(path, "_SUCCESS"))}


def read_daily_sales(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The daily table after the last batch, or after the last one before a given batch."""
    finished = {number: path for number, path in _finished_batches(spark, root).items() if before is None or number < before}
    return spark.read.schema(DAILY).parquet(finished[max(finished)]) if finished else spark.createDataFrame([], DAILY)


def daily_totals(parts: DataFrame) -> DataFrame:
    """The days with items in one partition. They are summed before they are brought there: one task has not to hold all groups."""
    total = parts.groupBy("purchase_date").agg(*[F.sum(c).alias(c) for c in ("orders", "items", "revenue")])
    return total.where("items > 0").repartition(1)


def start_daily_sales(messages: DataFrame, root: str, checkpoint: str, available_now: bool = True, processing_time: str = "10 seconds"):
    """Keep the daily table under ``root`` current; a batch that runs again replaces its own table."""
    def add(changes: DataFrame, batch_id: int) -> None:
        spark = changes.sparkSession
        changed = changes.select(F.to_date("day").alias("purchase_date"), "orders", "items", "revenue")
        daily_totals(read_daily_sales(spark, root, batch_id).unionByName(changed)).write.mode("overwrite").parquet(f"{root}/batch={batch_id}")

    changes = sales_messages(messages).groupBy("order_id").applyInPandasWithState(
        update_order, "day string, orders long, items long, revenue double", "sales string", "update", GroupStateTimeout.NoTimeout)
    writer = changes.writeStream.outputMode("update").foreachBatch(add).option("checkpointLocation", checkpoint)
    with session_settings(messages.sparkSession, DISK_STATE):
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()


def stream_daily_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from emporium.streaming.jobs import message_stream
    root = new_workspace(spark, "stream-daily-sales")
    start_daily_sales(message_stream(spark, source_dir), f"{root}/daily", f"{root}/checkpoint").awaitTermination()
    return read_daily_sales(spark, f"{root}/daily")
