"""Published gold tables that dashboards and detectors read.

The order-item fact and its order-grain summary are published once per
snapshot of the source files (a fingerprint of their paths, sizes and
modification times) under the shared folder, and reused by every reader, in
later sessions as well; a change in the sources triggers a new build. Readers therefore scan a columnar table
partitioned by purchase month instead of re-running the star join.
"""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.plans.bulk import FACT_PARTITION, publish_fact, read_fact
from emporium.plans.warehouse import fact_from_tables
from emporium.session import shared_root
from emporium.sources.sinks import POINTER_FILE, _fs, path_exists, publish_version, read_published
from emporium.sources.tables import ORDER_TABLES, Tables, table_path

ORDER_SUMMARY_COLUMNS = ["customer_id", "order_status", "purchase_date_key", "approved_date_key",
                         "delivered_carrier_date_key", "delivered_customer_date_key", "estimated_delivery_date_key",
                         "payment_value_total", "payment_installments_max", "payment_type_main", "review_score"]

_lock = threading.Lock()


def source_fingerprint(spark: SparkSession, source_dir: str, names=ORDER_TABLES) -> str:
    """A digest of the source files' paths, sizes and modification times."""
    parts = []
    for name in names:
        fs, p = _fs(spark, table_path(source_dir, name))
        if not fs.exists(p):
            parts.append(f"{name}:absent")
            continue
        it = fs.listFiles(p, True)
        while it.hasNext():
            st = it.next()
            parts.append(f"{st.getPath()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(parts)).encode()).hexdigest()


def order_summary(fact: DataFrame) -> DataFrame:
    """One row per order: order-level columns of the fact, item revenue and item count."""
    return fact.groupBy("order_id").agg(
        *[F.max(c).alias(c) for c in ORDER_SUMMARY_COLUMNS],
        F.sum(F.col("price") + F.col("freight_value")).alias("revenue"), F.count("*").alias("items"))


def _gold_root(spark: SparkSession, source_dir: str) -> str:
    root = f"{shared_root(spark).rstrip('/')}/emporium/gold-{source_fingerprint(spark, source_dir)[:20]}"
    with _lock:
        if path_exists(spark, f"{root}/order_summary/{POINTER_FILE}"):  # published last
            return root
        publish_fact(fact_from_tables(Tables(spark, source_dir)), root)
        summary = order_summary(read_fact(spark, root)).withColumn(
            FACT_PARTITION, (F.col("purchase_date_key") / 100).cast("int"))
        publish_version(summary, f"{root}/order_summary", sort_key=("order_id",), partition_by=(FACT_PARTITION,))
        return root


def gold_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published order-item fact for the current snapshot of ``source_dir``."""
    return read_fact(spark, _gold_root(spark, source_dir))


def gold_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published order-grain summary for the current snapshot of ``source_dir``."""
    return read_published(spark, f"{_gold_root(spark, source_dir)}/order_summary").drop(FACT_PARTITION)
