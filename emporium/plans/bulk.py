"""Bulk loads: coercion by column name, bronze loads, the full warehouse refresh, bootstrap and seeding.

Bronze is an append-only log of the source tables. The refresh rebuilds
silver and the gold fact from bronze in full; every table is published as a
new version, so a refresh never overwrites a table its own plan reads and
readers never see a half-written fact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.cleaning import PRODUCT_RENAMES, coerce_by_name, whole_number
from emporium.operators.rows import distinct_rows
from emporium.plans.warehouse import (FACT_ORDER_ITEMS_SQL, SILVER_CUSTOMERS_SQL, SILVER_PRODUCTS_SQL,
                                      SILVER_REVIEWS_SQL, SILVER_SELLERS_SQL, build_fact, silver_customers,
                                      silver_products, silver_reviews, silver_sellers, zip_points)
from emporium.session import new_workspace, run_side_by_side
from emporium.sources.csv import load_csv_typed
from emporium.sources.retention import Retention
from emporium.sources.sinks import (append_table, has_data_files, insert_if_absent, publish_version,
                                    read_published, seed_if_empty)
from emporium.sources.tables import SOURCE_TABLES, SPECS, Tables, table_path

# Columns of the catalog holding whole-number counts stored as doubles.
PRODUCT_COUNT_COLUMNS = ("product_name_lenght", "product_description_lenght", "product_photos_qty")

FACT_PARTITION = "purchase_month"


# --------------------------------------------------------------------------- coercion

def rename_product_columns(df: DataFrame) -> DataFrame:
    present = {k: v for k, v in PRODUCT_RENAMES.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def coerce_columns(df: DataFrame) -> DataFrame:
    """Fix the misspelt product columns, then coerce every column by its name (same column order)."""
    renamed = rename_product_columns(df)
    return renamed.select(*[coerce_by_name(F.col(f.name), f.name, f.dataType).alias(f.name)
                            for f in renamed.schema.fields])


def repair_integers(catalog: DataFrame) -> DataFrame:
    """Whole-number product counts as integers under their corrected names; nulls and NaN stay null."""
    return catalog.select("product_id", *[whole_number(F.col(c)).alias(PRODUCT_RENAMES.get(c, c))
                                          for c in PRODUCT_COUNT_COLUMNS])


def bronze_columns(df: DataFrame) -> DataFrame:
    """Coerce by name, then return to each column's source type (the table spec)."""
    renamed = rename_product_columns(df)
    coerced = coerce_columns(df)
    return coerced.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) if f.dataType.simpleString() != "string"
                            else F.col(f.name) for f in renamed.schema.fields])


# --------------------------------------------------------------------------- bronze

def bronze_bulk_load(spark: SparkSession, source_dir: str, bronze_root: str) -> DataFrame:
    """Append every present source table to its bronze table; report rows appended per table."""
    def load(name: str) -> tuple[str, int]:
        src = Tables(spark, source_dir)[name]
        spec = SPECS[name]
        sort_key = [PRODUCT_RENAMES.get(c, c) for c in (spec.sort_key or spec.columns[:1])]
        target = f"{bronze_root}/{name}"
        before = spark.read.parquet(target).count() if has_data_files(spark, target) else 0
        append_table(bronze_columns(src), target, sort_key)
        return name, spark.read.parquet(target).count() - before

    present = [n for n in SOURCE_TABLES if has_data_files(spark, table_path(source_dir, n))]
    rows = run_side_by_side([lambda n=n: load(n) for n in present])
    return spark.createDataFrame(rows, "table_name string, rows_appended long")


def read_bronze(spark: SparkSession, bronze_root: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(f"{bronze_root}/{name}") for name in SOURCE_TABLES
            if has_data_files(spark, f"{bronze_root}/{name}")}


def load_csv_files(spark: SparkSession, csv_root: str, target_root: str, names: Sequence[str]) -> DataFrame:
    """Load the CSV files of each table under its declared types; one row for each table and column.

    ``n_unreadable`` counts fields that held text but became null. A missing file is an error, not an empty table.
    """
    def load(name: str) -> list[tuple]:
        return [(name, *column) for column in load_csv_typed(spark, f"{csv_root}/{name}", SPECS[name].schema, f"{target_root}/{name}")]

    rows = [row for of_table in run_side_by_side([lambda name=name: load(name) for name in names]) for row in of_table]
    return spark.createDataFrame(rows, "table_name string, column_name string, n_values long, n_unreadable long, n_chars long")


# --------------------------------------------------------------------------- refresh

def publish_fact(fact: DataFrame, gold_root: str, version: str | None = None,
                 publish: Callable[..., str] = publish_version) -> str:
    """Publish the fact as a new version, partitioned by purchase month and sorted by key within files."""
    with_month = fact.withColumn(FACT_PARTITION, (F.col("purchase_date_key") / 100).cast("int"))
    return publish(with_month, f"{gold_root}/fact_order_items", sort_key=("order_id", "order_item_id"),
                   partition_by=(FACT_PARTITION,), version=version)


def read_fact(spark: SparkSession, gold_root: str) -> DataFrame:
    return read_published(spark, f"{gold_root}/fact_order_items").drop(FACT_PARTITION)


def warehouse_refresh(spark: SparkSession, bronze: dict[str, DataFrame], silver_root: str, gold_root: str,
                      retention: Retention | None = None, version: str | None = None) -> DataFrame:
    """Rebuild the seven silver tables and the fact from bronze; one row per written table.

    With ``retention``, versions that have expired are removed once all tables are published.
    """
    points = zip_points(bronze["geo_points"])
    silver = {
        "silver_customers": (silver_customers(bronze["buyers"], bronze["geo_points"], points), ("customer_id",)),
        "silver_sellers": (silver_sellers(bronze["merchants"], bronze["geo_points"], points), ("seller_id",)),
        "silver_products": (silver_products(bronze["catalog"], bronze["category_names"]), ("product_id",)),
        "silver_orders": (distinct_rows(bronze["order_headers"]), ("order_id",)),
        "silver_order_items": (distinct_rows(bronze["order_lines"]), ("order_id", "order_item_id")),
        "silver_order_payments": (distinct_rows(bronze["payments"]), ("order_id", "payment_sequential")),
        "silver_reviews": (silver_reviews(bronze["reviews"]), ("review_id", "order_id")),
    }
    publish_table = retention.publish if retention else publish_version

    def publish(name: str, df: DataFrame, key) -> tuple[str, int]:
        publish_table(df, f"{silver_root}/{name}", sort_key=key, version=version)
        return name, read_published(spark, f"{silver_root}/{name}").count()

    counts = run_side_by_side([lambda n=n, d=d, k=k: publish(n, d, k) for n, (d, k) in silver.items()])
    s = {name: read_published(spark, f"{silver_root}/{name}") for name in silver}
    fact = build_fact(s["silver_orders"], s["silver_order_items"], s["silver_order_payments"],
                      s["silver_reviews"])
    publish_fact(fact, gold_root, version, publish_table)
    counts.append(("fact_order_items", read_fact(spark, gold_root).count()))
    if retention:
        retention.clean()
    return spark.createDataFrame(counts, "table_name string, rows_written long")


def warehouse_bootstrap(spark: SparkSession, source_dir: str, warehouse_root: str) -> DataFrame:
    """Load bronze from the files and build silver and gold, on an empty warehouse only."""
    bronze_root = f"{warehouse_root}/bronze"
    if any(has_data_files(spark, f"{bronze_root}/{name}") for name in SOURCE_TABLES):
        raise RuntimeError(f"bronze under {bronze_root} already holds rows; bootstrap runs on an empty warehouse")
    bronze_bulk_load(spark, source_dir, bronze_root)
    warehouse_refresh(spark, read_bronze(spark, bronze_root), f"{warehouse_root}/silver", f"{warehouse_root}/gold")
    return read_fact(spark, f"{warehouse_root}/gold")


# --------------------------------------------------------------------------- operational seeding

def operational_reference(df: DataFrame, name: str) -> DataFrame:
    """Reference rows as the operational store keeps them: corrected names, whole-number counts as ints."""
    if name != "catalog":
        return df
    out = df
    for c in PRODUCT_COUNT_COLUMNS:
        out = out.withColumn(c, whole_number(F.col(c)))
    return rename_product_columns(out)


def seed_reference_tables(spark: SparkSession, source_dir: str, store_root: str) -> DataFrame:
    """Seed the five reference tables into the operational store when each target has no rows."""
    t = Tables(spark, source_dir)
    rows = []
    for name in ("geo_points", "buyers", "merchants", "catalog", "category_names"):
        df = operational_reference(t[name], name)
        target = f"{store_root}/{name}"
        spec = SPECS[name]
        if has_data_files(spark, target) and not spark.read.parquet(target).isEmpty():
            rows.append((name, 0))
        elif spec.key:
            key = [PRODUCT_RENAMES.get(k, k) for k in spec.key]
            rows.append((name, insert_if_absent(df, target, key)))
        else:
            rows.append((name, seed_if_empty(df, target)))
    return spark.createDataFrame(rows, "table_name string, rows_loaded long")


# --------------------------------------------------------------------------- jobs over a source folder

def coerce_by_name_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return coerce_columns(Tables(spark, source_dir).catalog)


def repair_integers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return repair_integers(Tables(spark, source_dir).catalog)


def bronze_bulk_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return bronze_bulk_load(spark, source_dir, new_workspace(spark, "bronze"))


def warehouse_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_workspace(spark, "warehouse")
    t = Tables(spark, source_dir)
    return warehouse_refresh(spark, {n: t[n] for n in SOURCE_TABLES}, f"{root}/silver", f"{root}/gold")


def warehouse_bootstrap_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse_bootstrap(spark, source_dir, new_workspace(spark, "warehouse"))


def fact_order_items_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from emporium.plans.warehouse import fact_from_tables
    root = new_workspace(spark, "gold")
    publish_fact(fact_from_tables(Tables(spark, source_dir)), root)
    return read_fact(spark, root)


def seed_reference_tables_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return seed_reference_tables(spark, source_dir, new_workspace(spark, "operational"))


COERCE_BY_NAME_SQL = """
SELECT coalesce(product_id, 'Unknown') AS product_id, coalesce(product_category_name, 'Unknown') AS product_category_name,
       CASE WHEN product_name_lenght IS NULL OR isnan(product_name_lenght) THEN 0.0 ELSE product_name_lenght END AS product_name_length,
       CASE WHEN product_description_lenght IS NULL OR isnan(product_description_lenght) THEN 0.0 ELSE product_description_lenght END AS product_description_length,
       CASE WHEN product_photos_qty IS NULL OR isnan(product_photos_qty) THEN 0.0 ELSE product_photos_qty END AS product_photos_qty,
       CASE WHEN product_weight_g IS NULL OR isnan(product_weight_g) THEN 0.0 ELSE product_weight_g END AS product_weight_g,
       CASE WHEN product_length_cm IS NULL OR isnan(product_length_cm) THEN 0.0 ELSE product_length_cm END AS product_length_cm,
       CASE WHEN product_height_cm IS NULL OR isnan(product_height_cm) THEN 0.0 ELSE product_height_cm END AS product_height_cm,
       CASE WHEN product_width_cm IS NULL OR isnan(product_width_cm) THEN 0.0 ELSE product_width_cm END AS product_width_cm
FROM catalog
"""

REPAIR_INTEGERS_SQL = """
SELECT product_id,
       CASE WHEN isnan(product_name_lenght) THEN NULL ELSE TRY_CAST(trunc(product_name_lenght) AS INTEGER) END AS product_name_length,
       CASE WHEN isnan(product_description_lenght) THEN NULL ELSE TRY_CAST(trunc(product_description_lenght) AS INTEGER) END AS product_description_length,
       CASE WHEN isnan(product_photos_qty) THEN NULL ELSE TRY_CAST(trunc(product_photos_qty) AS INTEGER) END AS product_photos_qty
FROM catalog
"""

BRONZE_BULK_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*) AS rows_appended FROM {n}" for n in SOURCE_TABLES)

WAREHOUSE_REFRESH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows_written FROM ({sql})" for name, sql in (
        ("silver_customers", SILVER_CUSTOMERS_SQL), ("silver_sellers", SILVER_SELLERS_SQL),
        ("silver_products", SILVER_PRODUCTS_SQL), ("silver_reviews", SILVER_REVIEWS_SQL),
        ("silver_orders", "SELECT DISTINCT * FROM order_headers"),
        ("silver_order_items", "SELECT DISTINCT * FROM order_lines"),
        ("silver_order_payments", "SELECT DISTINCT * FROM payments"),
        ("fact_order_items", FACT_ORDER_ITEMS_SQL)))

WAREHOUSE_BOOTSTRAP_SQL = FACT_ORDER_ITEMS_SQL

SEED_REFERENCE_TABLES_SQL = """
SELECT 'geo_points' AS table_name, count(*) AS rows_loaded FROM geo_points
UNION ALL SELECT 'buyers', count(DISTINCT customer_id) FROM buyers
UNION ALL SELECT 'merchants', count(DISTINCT seller_id) FROM merchants
UNION ALL SELECT 'catalog', count(DISTINCT product_id) FROM catalog
UNION ALL SELECT 'category_names', count(DISTINCT product_category_name) FROM category_names
"""
