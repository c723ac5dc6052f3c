"""The gate between bronze and silver: rows with broken references are set aside with their reasons."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.rows import distinct_rows
from emporium.sources.sinks import written_once
from emporium.sources.tables import ORDER_TABLES, SPECS, Tables

# The column that tells an order's rows apart in each table of its children.
PARTS = {"order_lines": "order_item_id", "payments": "payment_sequential", "reviews": "review_id"}


def _with_known(rows: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """``rows`` with a column ``known_<key>``, null where the parent table lacks the key."""
    return rows.join(parent.select(key).distinct().withColumn(f"known_{key}", F.lit(True)), key, "left")


def _reasons(**missing: Column) -> Column:
    return F.array_compact(F.array(*[F.when(condition, reason) for reason, condition in sorted(missing.items())]))


def checked_tables(t: Tables) -> dict[str, DataFrame]:
    """The distinct rows of each order table with ``reasons``, empty for rows whose references all hold."""
    orders = _with_known(distinct_rows(t.order_headers), t.buyers, "customer_id")
    orders = written_once(orders.withColumn("reasons", _reasons(unknown_customer=F.col("known_customer_id").isNull()))
                          .drop("known_customer_id"), "checked-orders")
    parents = orders.groupBy("order_id").agg(F.max(F.size("reasons") > 0).alias("order_held"))
    checked = {"order_headers": orders}
    for name in PARTS:
        rows = distinct_rows(t[name])
        columns = rows.columns
        rows = rows.join(parents, "order_id", "left")
        missing = {"unknown_order": F.col("order_held").isNull(), "order_quarantined": F.col("order_held")}
        if name == "order_lines":
            rows = _with_known(_with_known(rows, t.catalog, "product_id"), t.merchants, "seller_id")
            missing |= {"unknown_product": F.col("known_product_id").isNull(), "unknown_seller": F.col("known_seller_id").isNull()}
        checked[name] = written_once(rows.select(*columns, _reasons(**missing).alias("reasons")), f"checked-{name}")
    return checked


def key_report(t: Tables) -> DataFrame:
    """Per order table: rows, repeated rows, rows with an unfilled key, and keys whose rows differ."""
    parts = []
    for name in ORDER_TABLES:
        key, columns = list(SPECS[name].key), t[name].columns
        distinct = t[name].groupBy(*columns).agg(F.count("*").alias("copies"))
        per_key = distinct.groupBy(*key).agg(F.sum("copies").alias("rows"), F.count("*").alias("versions"))
        unfilled = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key])
        parts.append(per_key.agg(F.sum("rows").alias("n_rows"), F.sum(F.col("rows") - F.col("versions")).alias("n_repeated"),
                                 F.sum(F.when(unfilled, F.col("rows"))).alias("n_unfilled_keys"),
                                 F.count_if(F.col("versions") > 1).alias("n_differing_keys")).na.fill(0)
                     .select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def quality_gate(t: Tables) -> DataFrame:
    """Write silver, quarantine and the key report; return each quarantined row's table, order, part and reasons."""
    written_once(key_report(t), "key-report")
    held = []
    for name, rows in checked_tables(t).items():
        written_once(rows.where(F.size("reasons") == 0).drop("reasons"), f"silver-{name}")
        quarantined = written_once(rows.where(F.size("reasons") > 0), f"quarantine-{name}")
        part = F.col(PARTS[name]).cast("string") if name in PARTS else F.lit("")
        held.append(quarantined.select(F.lit(name).alias("table_name"), "order_id", part.alias("part"), "reasons"))
    return reduce(DataFrame.unionByName, held)


QUALITY_GATE_SQL = """
WITH o AS (SELECT DISTINCT *, customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM buyers WHERE customer_id IS NOT NULL) AS held
           FROM order_headers),
c AS (SELECT 'order_lines' AS table_name, order_id, CAST(order_item_id AS VARCHAR) AS part,
             product_id IS NULL OR product_id NOT IN (SELECT product_id FROM catalog WHERE product_id IS NOT NULL) AS no_product,
             seller_id IS NULL OR seller_id NOT IN (SELECT seller_id FROM merchants WHERE seller_id IS NOT NULL) AS no_seller
      FROM (SELECT DISTINCT * FROM order_lines)
      UNION ALL SELECT 'payments', order_id, CAST(payment_sequential AS VARCHAR), false, false FROM (SELECT DISTINCT * FROM payments)
      UNION ALL SELECT 'reviews', order_id, review_id, false, false FROM (SELECT DISTINCT * FROM reviews)),
r AS (SELECT c.table_name, c.order_id, c.part,
             list_filter([CASE WHEN o.held THEN 'order_quarantined' END, CASE WHEN o.order_id IS NULL THEN 'unknown_order' END,
                          CASE WHEN no_product THEN 'unknown_product' END, CASE WHEN no_seller THEN 'unknown_seller' END],
                         lambda x: x IS NOT NULL) AS reasons
      FROM c LEFT JOIN o ON c.order_id = o.order_id)
SELECT 'order_headers' AS table_name, order_id, '' AS part, ['unknown_customer'] AS reasons FROM o WHERE held
UNION ALL SELECT * FROM r WHERE len(reasons) > 0
"""


def quality_gate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality_gate(Tables(spark, source_dir))
