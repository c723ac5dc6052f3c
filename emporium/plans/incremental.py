"""Keep the gold fact current by loads that rewrite only what they touch.

Arrived rows lie in a landing area by load and by purchase month of their order. A load finds the orders that
got new rows, builds their fact rows again from all that has arrived for them, and writes the purchase months
they lie in anew; the rows of all other orders are carried over as they are, and other months aren't read. One
small file names the folder of each month and the last load. It is replaced in one step, so readers see a load
whole or not at all, a load that failed half-way starts again, and one that is repeated changes nothing.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from emporium.operators.rows import distinct_rows
from emporium.plans.bulk import FACT_PARTITION
from emporium.plans.warehouse import FACT_COLUMNS, FACT_ORDER_ITEMS_SQL, build_fact
from emporium.session import SMALL_BROADCASTS, new_workspace, run_side_by_side, session_settings
from emporium.sources.sinks import has_data_files, path_exists, read_text, write_text_atomically, written_once
from emporium.sources.tables import ORDER_TABLES, SPECS, Tables

STATE_FILE = "_STATE"


def month_number(column: str | Column) -> Column:
    """Year and month as one number, such as 202103."""
    return (F.year(column) * 100 + F.month(column)).cast("int")


# --------------------------------------------------------------------------- landing area

def land_monthly(tables: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """The order tables as they would have arrived month by month, written by ``load`` and with their ``order_month``.

    Items and payments come with their order, in its month of purchase, and reviews when they are created, but
    not before their order. Children of unknown orders never arrive.
    """
    orders = distinct_rows(tables["order_headers"], SPECS["order_headers"].key)
    bought = orders.select("order_id", month_number("order_purchase_timestamp").alias("order_month"))
    spark = orders.sparkSession

    def land(name: str) -> DataFrame:
        rows = distinct_rows(tables[name], SPECS[name].key).join(bought, "order_id")
        created = month_number("review_creation_date") if name == "reviews" else F.lit(None)
        rows.withColumn("load", F.greatest("order_month", created)).repartition("load").write.partitionBy("load").parquet(f"{root}/{name}")
        fields = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in SPECS[name].schema.fields)
        return spark.read.schema(f"{fields}, order_month int, load int").parquet(f"{root}/{name}")

    return dict(zip(ORDER_TABLES, run_side_by_side([lambda name=name: land(name) for name in ORDER_TABLES])))


def loads_of(arrived: dict[str, DataFrame]) -> list[int]:
    """The months in which anything arrived; a child never comes in a month without its order or a review."""
    return sorted(row["load"] for row in arrived["order_headers"].select("load").union(arrived["reviews"].select("load")).distinct().collect())


# --------------------------------------------------------------------------- loads

def read_state(spark: SparkSession, fact_root: str) -> dict:
    """The last load, and the folder and row counts of each month of the fact."""
    path = f"{fact_root}/{STATE_FILE}"
    return json.loads(read_text(spark, path)) if path_exists(spark, path) else {"load": None, "months": {}}


def read_months(spark: SparkSession, state: dict, months: list[int] | None = None) -> DataFrame:
    """The fact, or only some of its purchase months."""
    folders = [month["folder"] for number, month in state["months"].items() if months is None or int(number) in months]
    empty = build_fact(*[spark.createDataFrame([], SPECS[name].schema) for name in ORDER_TABLES]).limit(0)
    return spark.read.schema(empty.schema).parquet(*folders) if folders else empty


def apply_load(arrived: dict[str, DataFrame], fact_root: str, load: int) -> dict:
    """Bring the fact up to date with one load of the arrived tables; it writes nothing if it was applied before."""
    spark = arrived["order_headers"].sparkSession
    state = read_state(spark, fact_root)
    counts = {"orders_touched": 0, "fact_rows_written": 0}
    if state["load"] is None or load > state["load"]:
        new = [arrived[name].where(F.col("load") == load).select("order_id", "order_month") for name in ("order_headers", "reviews")]
        touched = written_once(new[0].union(new[1]).distinct(), "touched-orders")  # items and payments come with their order
        per_month = {row.order_month: row.n for row in touched.groupBy("order_month").agg(F.count("*").alias("n")).collect()}
        months = sorted(per_month)

        # Only the months of touched orders are read, of the fact as well as of the arrived rows; none came before its order.
        ids = touched.select("order_id")
        theirs = {name: rows.where(F.col("load").between(months[0], load) & F.col("order_month").isin(months))
                  .join(ids, "order_id", "left_semi").select(*SPECS[name].columns) for name, rows in arrived.items()}
        written = Observation()
        built = build_fact(*[theirs[name] for name in ORDER_TABLES]).observe(written, F.count(F.lit(1)).alias("rows"))
        others = read_months(spark, state, months).join(ids, "order_id", "left_anti").select(*FACT_COLUMNS)
        folder = f"{fact_root}/load={load}-{uuid.uuid4().hex[:8]}"
        (built.union(others).withColumn(FACT_PARTITION, (F.col("purchase_date_key") / 100).cast("int"))
         .sortWithinPartitions(FACT_PARTITION, "order_id", "order_item_id")
         .write.partitionBy(FACT_PARTITION).parquet(folder))
        counts = {"orders_touched": sum(per_month.values()), "fact_rows_written": written.get["rows"]}

        sizes = spark.read.parquet(folder).groupBy(FACT_PARTITION).agg(
            F.count("*").alias("rows"), F.count_if(F.col("review_score") > 0).alias("reviewed")).collect() if has_data_files(spark, folder) else []
        for month in sizes:
            state["months"][str(month[FACT_PARTITION])] = {
                "folder": f"{folder}/{FACT_PARTITION}={month[FACT_PARTITION]}", "rows": month["rows"], "reviewed": month["reviewed"]}
        state["load"] = load
        write_text_atomically(spark, f"{fact_root}/{STATE_FILE}", json.dumps(state))
    return counts | {"fact_rows_total": sum(month["rows"] for month in state["months"].values()),
                     "reviewed_rows": sum(month["reviewed"] for month in state["months"].values())}


def incremental_refresh(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Land the order tables and apply them month by month to an empty fact; one row for each load."""
    with session_settings(spark, SMALL_BROADCASTS):
        arrived = land_monthly(tables, f"{root}/landing")
        rows = [(load, *apply_load(arrived, f"{root}/fact", load).values()) for load in loads_of(arrived)]
    return spark.createDataFrame(rows, "load int, orders_touched long, fact_rows_written long, fact_rows_total long, reviewed_rows long").select(
        F.make_date((F.col("load") / 100).cast("int"), F.col("load") % 100, F.lit(1)).alias("load_month"),
        "orders_touched", "fact_rows_written", "fact_rows_total", "reviewed_rows")


def incremental_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = Tables(spark, source_dir)
    return incremental_refresh(spark, {name: tables[name] for name in ORDER_TABLES}, new_workspace(spark, "incremental"))


INCREMENTAL_REFRESH_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, date_trunc('month', order_purchase_timestamp) AS bought FROM order_headers),
r AS (SELECT o.order_id, greatest(bought, date_trunc('month', review_creation_date)) AS came, review_score
      FROM (SELECT DISTINCT * FROM reviews) v JOIN o ON v.order_id = o.order_id),
arrivals AS (SELECT order_id, bought AS came FROM o UNION SELECT order_id, came FROM r),
items AS (SELECT order_id, count(*) AS n FROM ({FACT_ORDER_ITEMS_SQL}) GROUP BY order_id),
loads AS (SELECT came, count(*) AS orders_touched, coalesce(sum(n), 0) AS fact_rows_written
          FROM arrivals LEFT JOIN items USING (order_id) GROUP BY came),
scored AS (SELECT l.came, r.order_id, round_even(avg(review_score), 0) AS score
           FROM loads l JOIN r ON r.came <= l.came GROUP BY l.came, r.order_id)
SELECT CAST(came AS DATE) AS load_month, orders_touched, CAST(fact_rows_written AS BIGINT) AS fact_rows_written,
       (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM o JOIN items USING (order_id) WHERE bought <= loads.came) AS fact_rows_total,
       (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM scored JOIN items USING (order_id)
        WHERE scored.came = loads.came AND score > 0) AS reviewed_rows
FROM loads
"""
