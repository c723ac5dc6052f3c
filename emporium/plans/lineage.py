"""From each order item of the gold fact back to the stream messages behind it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.session import new_workspace, run_side_by_side
from emporium.sources.messages import TOPICS, bronze_rows
from emporium.sources.tables import Tables

SOURCE = ("topic", "partition", "offset")
ITEM = ("order_id", "order_item_id")
KEYS_SCHEMA = "partition int, offset long, order_id string, order_item_id int, topic string"


def message_keys(messages: DataFrame, root: str) -> DataFrame:
    """The order, and for items the item number, of each message that bronze accepts; written once to ``root``."""
    def write(topic: str) -> None:
        accepted = bronze_rows(messages, topic).where(F.col("_reject").isNull())
        number = F.col("order_item_id") if "order_item_id" in accepted.columns else F.lit(None).cast("int")
        (accepted.select("partition", "offset", "order_id", number.alias("order_item_id"))
         .write.parquet(f"{root}/topic={topic}"))

    run_side_by_side([lambda t=t: write(t) for t in TOPICS])
    return messages.sparkSession.read.schema(KEYS_SCHEMA).parquet(root)


def gold_lineage(keys: DataFrame) -> DataFrame:
    """One row per gold item and message behind it.

    An item is in gold when its order has arrived too. Behind it are all messages of the item itself and all orders,
    payments and reviews of its order, repeats included. Joins read only keys; none reads the messages' text.
    """
    items = keys.where("topic = 'topic_order_items'")
    of_orders = keys.where("topic <> 'topic_order_items'").drop("order_item_id")
    arrived = keys.where("topic = 'topic_orders'").select("order_id").distinct()
    in_gold = items.join(arrived, "order_id", "left_semi")
    shared = in_gold.select(*ITEM).distinct().join(of_orders, "order_id")
    return in_gold.select(*ITEM, *SOURCE).unionByName(shared.select(*ITEM, *SOURCE))


def gold_lineage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold_lineage(message_keys(Tables(spark, source_dir).topic_messages, new_workspace(spark, "lineage")))


_READABLE = "coalesce(" + ", ".join(f"try_strptime(value ->> '{{0}}', '{layout}')" for layout in (
    "%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d")) + ") IS NOT NULL"

GOLD_LINEAGE_SQL = f"""
WITH m AS (
  SELECT topic, "partition", "offset",
         CASE WHEN value ->> 'order_id' IN ('nan', 'None', 'NaT', '') THEN '' ELSE coalesce(value ->> 'order_id', '') END AS order_id,
         coalesce(TRY_CAST(trunc(TRY_CAST(value ->> 'order_item_id' AS DOUBLE)) AS INTEGER), 0) AS order_item_id
  FROM (SELECT * FROM topic_messages WHERE json_valid(value) AND json_type(value) = 'OBJECT')
  WHERE topic = 'topic_order_payments'
     OR topic = 'topic_orders' AND {_READABLE.format("order_purchase_timestamp")}
     OR topic = 'topic_order_items' AND {_READABLE.format("shipping_limit_date")}
     OR topic = 'topic_order_reviews' AND {_READABLE.format("review_creation_date")}),
gold AS (SELECT DISTINCT order_id, order_item_id FROM m WHERE topic = 'topic_order_items'
         AND order_id IN (SELECT order_id FROM m WHERE topic = 'topic_orders'))
SELECT g.order_id, g.order_item_id, m.topic, m."partition", m."offset"
FROM gold g JOIN m ON g.order_id = m.order_id AND (m.topic <> 'topic_order_items' OR g.order_item_id = m.order_item_id)
"""
