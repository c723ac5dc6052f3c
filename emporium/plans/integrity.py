"""Integrity checks: foreign-key orphans, table counts and key deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.rows import distinct_rows, lookup_join
from emporium.session import new_workspace
from emporium.sources.sinks import write_sorted
from emporium.sources.tables import ORDER_TABLES, SPECS, Tables

# Foreign keys of the order data: (child table, column, parent table, parent column).
RELATIONS = (
    ("order_headers", "customer_id", "buyers", "customer_id"),
    ("order_lines", "order_id", "order_headers", "order_id"),
    ("payments", "order_id", "order_headers", "order_id"),
    ("reviews", "order_id", "order_headers", "order_id"),
    ("order_lines", "product_id", "catalog", "product_id"),
    ("order_lines", "seller_id", "merchants", "seller_id"),
)

# Parents that are lookup-sized (sellers, products) are broadcast when their size is proven;
# parents that grow with orders are joined by shuffle.
_LOOKUP_PARENTS = {"merchants", "catalog"}


def fk_orphans(t: Tables) -> DataFrame:
    """One row per relation and orphan value, with the number of distinct child rows holding it."""
    parts = []
    for child, col, parent, pcol in RELATIONS:
        rows = distinct_rows(t[child], SPECS[child].key).where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_ref")).agg(
            F.count("*").alias("n_rows"))
        keys = t[parent].select(F.col(pcol).alias("_ref")).distinct()
        if parent in _LOOKUP_PARENTS:
            orphans = lookup_join(rows, keys, "_ref", "left_anti")
        else:
            orphans = rows.join(keys, "_ref", "left_anti")
        parts.append(orphans.select(
            F.lit(f"{child}.{col}").alias("relation"), F.col("_ref").alias("orphan_value"), "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


FK_ORPHANS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}.{col}' AS relation, d.{col} AS orphan_value, count(*) AS n_rows
FROM (SELECT DISTINCT * FROM {c}) d WHERE d.{col} IS NOT NULL AND d.{col} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)
GROUP BY d.{col}""" for c, col, p, pc in RELATIONS)


def payment_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders without items, without payments, or whose payments differ from price and freight by over half a cent."""
    owed = distinct_rows(items, SPECS["order_lines"].key).where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.sum(F.col("price") + F.col("freight_value")).alias("item_total"))
    paid = distinct_rows(payments, SPECS["payments"].key).where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.sum("payment_value").alias("paid_total"))
    difference = F.coalesce("paid_total", F.lit(0.0)) - F.coalesce("item_total", F.lit(0.0))
    return owed.join(paid, "order_id", "full").withColumn("difference", difference).where(
        F.col("item_total").isNull() | F.col("paid_total").isNull() | (F.abs("difference") > 0.005))


PAYMENT_RECONCILIATION_SQL = """
WITH i AS (SELECT order_id, sum(price + freight_value) AS item_total FROM (SELECT DISTINCT * FROM order_lines)
           WHERE order_id IS NOT NULL GROUP BY 1),
p AS (SELECT order_id, sum(payment_value) AS paid_total FROM (SELECT DISTINCT * FROM payments)
      WHERE order_id IS NOT NULL GROUP BY 1),
d AS (SELECT coalesce(i.order_id, p.order_id) AS order_id, item_total, paid_total,
             coalesce(paid_total, 0) - coalesce(item_total, 0) AS difference
      FROM i FULL JOIN p ON i.order_id = p.order_id)
SELECT * FROM d WHERE item_total IS NULL OR paid_total IS NULL OR abs(difference) > 0.005
"""


def table_counts(t: Tables) -> DataFrame:
    """Rows (repeats included) of each of the four order tables; an empty table counts 0."""
    parts = [t[name].groupBy().count().select(F.lit(name).alias("table_name"), F.col("count").alias("n_rows"))
             for name in ORDER_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*) AS n_rows FROM {n}" for n in ORDER_TABLES)


def dedup_by_key(df: DataFrame, key) -> DataFrame:
    """One row per primary key; for tables whose rows sharing a key are identical."""
    return df.dropDuplicates(list(key))


def dedup_transactions(t: Tables, out_root: str) -> DataFrame:
    """Write each transaction table reduced to one row per key; report rows in and out."""
    spark = t.spark
    rows = []
    for name in ORDER_TABLES:
        spec = SPECS[name]
        path = f"{out_root}/{name}"
        write_sorted(dedup_by_key(t[name], spec.key), path, "errorifexists", spec.sort_key)
        rows.append((name, t[name].count(), spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "table_name string, rows_in long, rows_out long")


DEDUP_TRANSACTIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*) AS rows_in, "
    f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(SPECS[n].key)} FROM {n})) AS rows_out FROM {n}"
    for n in ORDER_TABLES)


def fk_orphans_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return fk_orphans(Tables(spark, source_dir))


def payment_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return payment_reconciliation(t.order_lines, t.payments)


def table_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return table_counts(Tables(spark, source_dir))


def dedup_transactions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dedup_transactions(Tables(spark, source_dir), new_workspace(spark, "silver-dedup"))
