"""Silver and gold: enrichment, rollups, the order-item fact and the calendar dimension.

Every builder is a DataFrame -> DataFrame function. The four inputs of the
fact are keyed by ``order_id``; payments and reviews are rolled up before the
join, so each input crosses the network once and the joins run on a shared
hash partitioning of ``order_id``.

The ``*_SQL`` constants state the same results in plain SQL over tables
registered under their source names; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.calendar import (date_key, day_name, is_weekend, iso_weekday, key_to_date,
                                         month_name)
from emporium.operators.rows import distinct_rows, lookup_join
from emporium.sources.tables import SPECS, Tables

FACT_COLUMNS = [
    "order_id", "order_item_id", "customer_id", "product_id", "seller_id",
    "purchase_date_key", "approved_date_key", "delivered_carrier_date_key",
    "delivered_customer_date_key", "estimated_delivery_date_key", "order_status",
    "price", "freight_value", "payment_value_total", "payment_installments_max",
    "payment_type_main", "review_score",
]

# Order timestamps and the fact's date-key column made from each.
DATE_KEY_COLUMNS = {
    "order_purchase_timestamp": "purchase_date_key",
    "order_approved_at": "approved_date_key",
    "order_delivered_carrier_date": "delivered_carrier_date_key",
    "order_delivered_customer_date": "delivered_customer_date_key",
    "order_estimated_delivery_date": "estimated_delivery_date_key",
}

# Calendar defaults: 3,650 days from 2016-01-01.
CALENDAR_START = "2016-01-01"
CALENDAR_DAYS = 3650


# --------------------------------------------------------------------------- zip points

def zip_points(geo: DataFrame) -> DataFrame:
    """One point per zip prefix: the smallest (lat, lng) pair, nulls last, and the prefix's row count.

    A grouped ``min_by`` keeps one candidate per prefix on the map side, so a
    prefix holding a large share of all points never reaches one task whole.
    """
    order = F.struct(F.col("geolocation_lat").isNull(), F.col("geolocation_lat"),
                     F.col("geolocation_lng").isNull(), F.col("geolocation_lng"))
    point = F.struct(F.col("geolocation_lat").alias("lat"), F.col("geolocation_lng").alias("lng"))
    return (geo.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_prefix"))
            .agg(F.min_by(point, order).alias("p"), F.count("*").alias("n_points"))
            .select("zip_prefix", "p.lat", "p.lng", "n_points"))


ZIP_POINTS_SQL = """
SELECT zip_prefix, lat, lng, n_points FROM (
  SELECT geolocation_zip_code_prefix AS zip_prefix, geolocation_lat AS lat, geolocation_lng AS lng,
         count(*) OVER (PARTITION BY geolocation_zip_code_prefix) AS n_points,
         row_number() OVER (PARTITION BY geolocation_zip_code_prefix
                            ORDER BY geolocation_lat NULLS LAST, geolocation_lng NULLS LAST) AS rn
  FROM geo_points) WHERE rn = 1
"""


def _enrich_with_point(df: DataFrame, key: str, zip_col: str, points: DataFrame, lat: str, lng: str) -> DataFrame:
    lookup = points.select(F.col("zip_prefix").alias(zip_col), F.col("lat").alias(lat), F.col("lng").alias(lng))
    return lookup_join(distinct_rows(df, [key]), lookup, zip_col, "left", derived=True)


def silver_customers(buyers: DataFrame, geo: DataFrame, points: DataFrame | None = None) -> DataFrame:
    """Each distinct buyer row with one map point for its zip prefix (exact text match)."""
    points = points if points is not None else zip_points(geo)
    return _enrich_with_point(buyers, "customer_id", "customer_zip_code_prefix", points, "customer_lat", "customer_lng").select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state",
        "customer_lat", "customer_lng")


def silver_sellers(merchants: DataFrame, geo: DataFrame, points: DataFrame | None = None) -> DataFrame:
    """Each distinct seller row with one map point for its zip prefix (exact text match)."""
    points = points if points is not None else zip_points(geo)
    return _enrich_with_point(merchants, "seller_id", "seller_zip_code_prefix", points, "seller_lat", "seller_lng").select(
        "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state", "seller_lat", "seller_lng")


_POINT_CTE = f"zp AS ({ZIP_POINTS_SQL})"

SILVER_CUSTOMERS_SQL = f"""
WITH {_POINT_CTE}, b AS (SELECT DISTINCT * FROM buyers)
SELECT b.customer_id, b.customer_unique_id, b.customer_zip_code_prefix, b.customer_city, b.customer_state,
       zp.lat AS customer_lat, zp.lng AS customer_lng
FROM b LEFT JOIN zp ON b.customer_zip_code_prefix = zp.zip_prefix
"""

SILVER_SELLERS_SQL = f"""
WITH {_POINT_CTE}, s AS (SELECT DISTINCT * FROM merchants)
SELECT s.seller_id, s.seller_zip_code_prefix, s.seller_city, s.seller_state,
       zp.lat AS seller_lat, zp.lng AS seller_lng
FROM s LEFT JOIN zp ON s.seller_zip_code_prefix = zp.zip_prefix
"""


def silver_products(catalog: DataFrame, category_names: DataFrame) -> DataFrame:
    """English category name (falling back to the original), weight and size per product."""
    names = category_names.select("product_category_name", "product_category_name_english").dropDuplicates(
        ["product_category_name"])
    joined = lookup_join(catalog, names, "product_category_name", "left")
    return joined.select(
        "product_id",
        F.coalesce("product_category_name_english", "product_category_name").alias("product_category_name_english"),
        "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")


SILVER_PRODUCTS_SQL = """
SELECT p.product_id, coalesce(t.product_category_name_english, p.product_category_name) AS product_category_name_english,
       p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm
FROM catalog p LEFT JOIN category_names t ON p.product_category_name = t.product_category_name
"""


def silver_reviews(reviews: DataFrame) -> DataFrame:
    """Distinct reviews without their free-text comments."""
    return reviews.select("review_id", "order_id", "review_score", "review_creation_date",
                          "review_answer_timestamp").dropDuplicates()


SILVER_REVIEWS_SQL = """
SELECT DISTINCT review_id, order_id, review_score, review_creation_date, review_answer_timestamp FROM reviews
"""


# --------------------------------------------------------------------------- rollups

def payment_rollup(payments: DataFrame, keyed: bool = True) -> DataFrame:
    """Per order: total paid, most instalments, and the type of the lowest payment_sequential."""
    return (distinct_rows(payments, SPECS["payments"].key if keyed else None).groupBy("order_id").agg(
        F.sum("payment_value").alias("payment_value_total"),
        F.max("payment_installments").alias("payment_installments_max"),
        F.min_by("payment_type", F.struct("payment_sequential", "payment_type")).alias("payment_type_main")))


PAYMENT_ROLLUP_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments)
SELECT order_id, sum(payment_value) AS payment_value_total,
       max(payment_installments) AS payment_installments_max,
       arg_min(payment_type, payment_sequential) AS payment_type_main
FROM p GROUP BY order_id
"""


def review_rollup(reviews: DataFrame, keyed: bool = True) -> DataFrame:
    """Per order: mean review score and number of (distinct) review rows."""
    return (distinct_rows(reviews, SPECS["reviews"].key if keyed else None).groupBy("order_id").agg(
        F.avg("review_score").alias("review_score_avg"), F.count("*").alias("n_reviews")))


REVIEW_ROLLUP_SQL = """
WITH r AS (SELECT DISTINCT * FROM reviews)
SELECT order_id, avg(review_score) AS review_score_avg, count(*) AS n_reviews FROM r GROUP BY order_id
"""


# --------------------------------------------------------------------------- fact

def build_fact(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame, keyed: bool = True) -> DataFrame:
    """The gold fact: one row per distinct item of a known order, with order dates, status and rollups.

    ``keyed`` promises that rows which share a table's key are copies. Without it only rows that are identical in
    every column count once, and items that differ under one key all stay.
    """
    o = distinct_rows(orders, SPECS["order_headers"].key if keyed else None)
    i = distinct_rows(items, SPECS["order_lines"].key if keyed else None)
    pay = payment_rollup(payments, keyed)
    rev = review_rollup(reviews, keyed).select("order_id", "review_score_avg")
    joined = i.join(o, "order_id", "inner").join(pay, "order_id", "left").join(rev, "order_id", "left")
    keys = [date_key(src).alias(dst) for src, dst in DATE_KEY_COLUMNS.items()]
    return joined.select(
        "order_id", "order_item_id", "customer_id", "product_id", "seller_id", *keys, "order_status",
        "price", "freight_value",
        F.coalesce("payment_value_total", F.lit(0.0)).alias("payment_value_total"),
        F.coalesce("payment_installments_max", F.lit(1)).alias("payment_installments_max"),
        F.coalesce("payment_type_main", F.lit("unknown")).alias("payment_type_main"),
        F.coalesce(F.bround("review_score_avg", 0).cast("int"), F.lit(0)).alias("review_score"),
    )


def _key_sql(col: str) -> str:
    return f"coalesce(CAST(year({col}) * 10000 + month({col}) * 100 + day({col}) AS INTEGER), 0)"


FACT_ORDER_ITEMS_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM order_headers),
i AS (SELECT DISTINCT * FROM order_lines),
p AS ({PAYMENT_ROLLUP_SQL}),
r AS ({REVIEW_ROLLUP_SQL})
SELECT i.order_id, i.order_item_id, o.customer_id, i.product_id, i.seller_id,
       {_key_sql('o.order_purchase_timestamp')} AS purchase_date_key,
       {_key_sql('o.order_approved_at')} AS approved_date_key,
       {_key_sql('o.order_delivered_carrier_date')} AS delivered_carrier_date_key,
       {_key_sql('o.order_delivered_customer_date')} AS delivered_customer_date_key,
       {_key_sql('o.order_estimated_delivery_date')} AS estimated_delivery_date_key,
       o.order_status, i.price, i.freight_value,
       coalesce(p.payment_value_total, 0.0) AS payment_value_total,
       coalesce(p.payment_installments_max, 1) AS payment_installments_max,
       coalesce(p.payment_type_main, 'unknown') AS payment_type_main,
       coalesce(CAST(round_even(r.review_score_avg, 0) AS INTEGER), 0) AS review_score
FROM i JOIN o ON i.order_id = o.order_id
LEFT JOIN p ON i.order_id = p.order_id
LEFT JOIN r ON i.order_id = r.order_id
"""


def fact_from_tables(t: Tables) -> DataFrame:
    return build_fact(t.order_headers, t.order_lines, t.payments, t.reviews)


# --------------------------------------------------------------------------- calendar and lookups

def dim_date(spark: SparkSession, start: str = CALENDAR_START, days: int = CALENDAR_DAYS) -> DataFrame:
    """The calendar dimension: ``days`` consecutive dates from ``start``, eleven columns."""
    d = F.date_add(F.to_date(F.lit(start)), F.col("id").cast("int"))
    return (spark.range(days).select(d.alias("full_date")).select(
        date_key("full_date").alias("date_key"), "full_date",
        F.year("full_date").alias("year"), F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month"), month_name(F.col("full_date")).alias("month_name"),
        F.weekofyear("full_date").alias("week_of_year"), F.dayofmonth("full_date").alias("day_of_month"),
        iso_weekday(F.col("full_date")).alias("day_of_week"), day_name(F.col("full_date")).alias("day_name"),
        is_weekend(F.col("full_date")).alias("is_weekend")))


def star_lookup(fact: DataFrame, buyers: DataFrame, merchants: DataFrame, products: DataFrame) -> DataFrame:
    """Resolve each fact row's person, places, category and purchase date.

    Buyers grow with orders and are joined by shuffle; sellers and products are
    broadcast only when their row count is under the bound.
    """
    b = distinct_rows(buyers, SPECS["buyers"].key).select("customer_id", "customer_unique_id", "customer_city",
                                                          "customer_state")
    s = distinct_rows(merchants, SPECS["merchants"].key).select("seller_id", "seller_city", "seller_state")
    p = products.select("product_id", F.col("product_category_name_english").alias("category"))
    out = fact.select("order_id", "order_item_id", "customer_id", "seller_id", "product_id", "purchase_date_key")
    out = out.join(b, "customer_id", "left")
    out = lookup_join(out, s, "seller_id", "left")
    out = lookup_join(out, p, "product_id", "left", derived=True)
    return out.select("order_id", "order_item_id", "customer_unique_id", "customer_city", "customer_state",
                      "seller_city", "seller_state", "category",
                      key_to_date("purchase_date_key").alias("purchase_date"))


STAR_LOOKUP_SQL = f"""
WITH f AS ({FACT_ORDER_ITEMS_SQL}),
b AS (SELECT DISTINCT * FROM buyers), s AS (SELECT DISTINCT * FROM merchants),
sp AS ({SILVER_PRODUCTS_SQL})
SELECT f.order_id, f.order_item_id, b.customer_unique_id, b.customer_city, b.customer_state,
       s.seller_city, s.seller_state, sp.product_category_name_english AS category,
       make_date(f.purchase_date_key // 10000, (f.purchase_date_key // 100) % 100, f.purchase_date_key % 100)
         AS purchase_date
FROM f LEFT JOIN b ON f.customer_id = b.customer_id
LEFT JOIN s ON f.seller_id = s.seller_id
LEFT JOIN sp ON f.product_id = sp.product_id
"""


# --------------------------------------------------------------------------- checks

def gold_checks(fact: DataFrame, items: DataFrame, calendar: DataFrame) -> DataFrame:
    """Two reconciliation checks: fact rows against distinct item rows, and date keys against the calendar."""
    places = F.posexplode(F.array(*[F.col(c) for c in DATE_KEY_COLUMNS.values()])).alias("place", "date_key")
    # One read of the fact: a row for each date key and the column it stands in.
    per_key = fact.select(places).groupBy("place", "date_key").agg(F.count("*").alias("n"))
    known = calendar.select("date_key", F.lit(True).alias("known"))
    dated = F.when(F.col("date_key") != 0, F.col("n"))
    found = per_key.join(F.broadcast(known), "date_key", "left").agg(
        F.sum(F.when(F.col("place") == 0, F.col("n"))).alias("rows"), F.sum(dated).alias("keys"),
        F.sum(F.when(F.col("known"), dated)).alias("known_keys")).na.fill(0)
    item_rows = distinct_rows(items, SPECS["order_lines"].key).select(F.count("*")).scalar()
    checks = [F.struct(F.lit(name).alias("check_name"), expected.alias("expected"), F.col(actual).alias("actual"))
              for name, expected, actual in (("fact_rows", F.col("items"), "rows"), ("date_keys", F.col("keys"), "known_keys"))]
    rows = found.withColumn("items", item_rows).select(F.inline(F.array(*checks)))
    return rows.withColumn("passed", F.col("expected") == F.col("actual"))


GOLD_CHECKS_SQL = f"""
WITH f AS ({FACT_ORDER_ITEMS_SQL}),
cal AS (SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key
        FROM (SELECT DATE '{CALENDAR_START}' + CAST(i AS INTEGER) AS d FROM range({CALENDAR_DAYS}) t(i))),
k AS (SELECT unnest([purchase_date_key, approved_date_key, delivered_carrier_date_key,
                     delivered_customer_date_key, estimated_delivery_date_key]) AS date_key FROM f),
nz AS (SELECT date_key FROM k WHERE date_key <> 0)
SELECT 'fact_rows' AS check_name, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS expected,
       (SELECT count(*) FROM f) AS actual,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) = (SELECT count(*) FROM f) AS passed
UNION ALL
SELECT 'date_keys', (SELECT count(*) FROM nz), (SELECT count(*) FROM nz WHERE date_key IN (SELECT date_key FROM cal)),
       (SELECT count(*) FROM nz) = (SELECT count(*) FROM nz WHERE date_key IN (SELECT date_key FROM cal))
"""


# --------------------------------------------------------------------------- jobs over a source folder

def zip_points_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return zip_points(Tables(spark, source_dir).geo_points)


def silver_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return silver_customers(t.buyers, t.geo_points)


def silver_sellers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return silver_sellers(t.merchants, t.geo_points)


def silver_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return silver_products(t.catalog, t.category_names)


def silver_reviews_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_reviews(Tables(spark, source_dir).reviews)


def payment_rollup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return payment_rollup(Tables(spark, source_dir).payments)


def review_rollup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return review_rollup(Tables(spark, source_dir).reviews)


def star_lookup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from emporium.plans.gold import gold_fact
    t = Tables(spark, source_dir)
    fact = gold_fact(spark, source_dir)
    return star_lookup(fact, t.buyers, t.merchants, silver_products(t.catalog, t.category_names))


def gold_checks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from emporium.plans.gold import gold_fact
    t = Tables(spark, source_dir)
    fact = gold_fact(spark, source_dir)
    return gold_checks(fact, t.order_lines, dim_date(spark))
