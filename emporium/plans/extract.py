"""Publishing the order files as messages: chronological batches, incremental extracts, children, encoding.

Orders are ranked by (purchase time, order id) with a distributed global rank
(range partitioning plus per-partition offsets), never a single-partition
window. Children take their order's batch through an equi-join on order_id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.operators.ranking import global_rank
from emporium.operators.rows import distinct_rows
from emporium.session import new_workspace
from emporium.sources.sinks import publish_version, write_text_atomically
from emporium.sources.tables import SPECS, Tables

BATCH_SIZE = 100
DEFAULT_MARK_TS = dt.datetime(2021, 6, 30, 12, 0, 0)
DEFAULT_MARK_ID = "8"

# Message topic of each order table, parents first.
TABLE_TOPICS = {
    "order_headers": "topic_orders",
    "order_lines": "topic_order_items",
    "payments": "topic_order_payments",
    "reviews": "topic_order_reviews",
}

CHILD_ENTITIES = {"order_lines": "items", "payments": "payments", "reviews": "reviews"}


def order_batches(orders: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Distinct orders numbered into chronological batches of ``size`` orders."""
    o = distinct_rows(orders.select("order_id", "order_purchase_timestamp"))
    ranked = global_rank(o, ["order_purchase_timestamp", "order_id"])
    return ranked.select("order_id", "order_purchase_timestamp",
                         F.floor((F.col("rank") - 1) / size).cast("long").alias("batch_no"))


def after_mark(orders: DataFrame, mark_ts: dt.datetime | None, mark_id: str | None) -> DataFrame:
    """Orders strictly after the (purchase time, order id) mark; a timestamp-only mark excludes ties."""
    o = distinct_rows(orders.select("order_id", "order_purchase_timestamp"))
    if mark_ts is None:
        return o
    ts = F.col("order_purchase_timestamp")
    mark = F.lit(mark_ts).cast(T.TimestampNTZType())
    if mark_id is None:
        return o.where(ts > mark)
    return o.where((ts > mark) | ((ts == mark) & (F.col("order_id") > F.lit(mark_id))))


def incremental_extract(orders: DataFrame, state_path: str, mark_ts: dt.datetime | None = DEFAULT_MARK_TS,
                        mark_id: str | None = DEFAULT_MARK_ID) -> DataFrame:
    """Select the unpublished orders and store the new mark (greatest (time, id) selected) in a one-row table.

    Each new mark is published as a new version of the state table; readers
    take the version its pointer names (``sources.sinks.read_published``).
    """
    picked = after_mark(orders, mark_ts, mark_id)
    new_mark = picked.agg(F.max(F.struct("order_purchase_timestamp", "order_id")).alias("m")).select(
        F.col("m.order_purchase_timestamp").alias("mark_ts"), F.col("m.order_id").alias("mark_id"))
    publish_version(new_mark.coalesce(1), state_path)
    return picked


def child_rows(t: Tables, batch: int = 5, size: int = BATCH_SIZE) -> DataFrame:
    """Per entity and order of one batch: the number of distinct child rows."""
    ids = order_batches(t.order_headers, size).where(F.col("batch_no") == batch).select("order_id").distinct()
    parts = []
    for table, entity in CHILD_ENTITIES.items():
        rows = distinct_rows(t[table], SPECS[table].key).join(ids, "order_id", "left_semi")
        parts.append(rows.groupBy("order_id").agg(F.count("*").alias("n_rows")).select(
            F.lit(entity).alias("entity"), "order_id", "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------------- encoding

def _double_text(c: Column) -> Column:
    """Shortest decimal text of a double, written without an exponent from 1e-4 up to 1e16."""
    plain = c.cast("string")
    big = F.regexp_replace(F.regexp_replace(c.cast("decimal(38,10)").cast("string"), "0+$", ""), r"\.$", ".0")
    small = F.regexp_replace(c.cast("decimal(38,20)").cast("string"), "0+$", "")
    return (F.when(F.isnan(c) | F.isnull(c), plain)
            .when((F.abs(c) >= 1e7) & (F.abs(c) < 1e16), big)
            .when((F.abs(c) >= 1e-4) & (F.abs(c) < 1e-3), small)
            .otherwise(plain))


def value_text(df: DataFrame) -> list[Column]:
    """Every column as message text: timestamps yyyy-MM-dd HH:mm:ss, numbers plain, null as 'nan'."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            s = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        elif isinstance(f.dataType, T.DoubleType):
            s = _double_text(c)
        else:
            s = c.cast("string")
        out.append(F.coalesce(s, F.lit("nan")).alias(f.name))
    return out


def encode_messages(t: Tables, size: int = BATCH_SIZE) -> DataFrame:
    """One message per distinct order row and per distinct child row of a known order, with its batch."""
    batches = order_batches(t.order_headers, size).select("order_id", "batch_no")
    parts = []
    for table, topic in TABLE_TOPICS.items():
        rows = distinct_rows(t[table])
        cols = SPECS[table].columns
        tagged = rows.join(batches, "order_id", "inner")
        parts.append(tagged.select(F.lit(topic).alias("topic"), "batch_no",
                                   F.to_json(F.struct(*value_text(tagged.select(*cols)))).alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_messages(t: Tables, out_root: str, size: int = BATCH_SIZE) -> DataFrame:
    """Write the messages to one folder per topic, sorted by batch, and store the last purchase time sent."""
    messages = encode_messages(t, size)
    (messages.repartitionByRange("batch_no").sortWithinPartitions("batch_no")
     .write.mode("errorifexists").partitionBy("topic").parquet(f"{out_root}/messages"))
    last = distinct_rows(t.order_headers).select(F.max("order_purchase_timestamp")).first()[0]
    write_text_atomically(t.spark, f"{out_root}/last_sent", "" if last is None else last.isoformat(sep=" "))
    return t.spark.read.parquet(f"{out_root}/messages").select("topic", "batch_no", "value")


# --------------------------------------------------------------------------- jobs over a source folder

def order_batches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_batches(Tables(spark, source_dir).order_headers)


def incremental_extract_job(spark: SparkSession, source_dir: str) -> DataFrame:
    state = new_workspace(spark, "extract-mark")
    return incremental_extract(Tables(spark, source_dir).order_headers, f"{state}/mark")


def child_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return child_rows(Tables(spark, source_dir))


def encode_messages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_messages(Tables(spark, source_dir), new_workspace(spark, "publish"))


ORDER_BATCHES_SQL = """
SELECT order_id, order_purchase_timestamp,
       (row_number() OVER (ORDER BY order_purchase_timestamp, order_id) - 1) // 100 AS batch_no
FROM (SELECT DISTINCT order_id, order_purchase_timestamp FROM order_headers)
"""

INCREMENTAL_EXTRACT_SQL = """
SELECT DISTINCT order_id, order_purchase_timestamp FROM order_headers
WHERE order_purchase_timestamp > TIMESTAMP '2021-06-30 12:00:00'
   OR (order_purchase_timestamp = TIMESTAMP '2021-06-30 12:00:00' AND order_id > '8')
"""

CHILD_ROWS_SQL = f"""
WITH b AS ({ORDER_BATCHES_SQL}), ids AS (SELECT DISTINCT order_id FROM b WHERE batch_no = 5)
SELECT 'items' AS entity, order_id, count(*) AS n_rows FROM (SELECT DISTINCT * FROM order_lines)
  WHERE order_id IN (SELECT order_id FROM ids) GROUP BY order_id
UNION ALL
SELECT 'payments', order_id, count(*) FROM (SELECT DISTINCT * FROM payments)
  WHERE order_id IN (SELECT order_id FROM ids) GROUP BY order_id
UNION ALL
SELECT 'reviews', order_id, count(*) FROM (SELECT DISTINCT * FROM reviews)
  WHERE order_id IN (SELECT order_id FROM ids) GROUP BY order_id
"""
