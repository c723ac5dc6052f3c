"""Dashboard queries over the gold tables.

Revenue is ``sum(price + freight_value)`` over fact rows. Order-level
measures read the order-grain summary (one row per order of the fact, with its
item revenue), so distinct-order counts are plain counts and an order's
payment total, which repeats on each of its items in the fact, is summed once.
Category and seller views read the order-item fact. The jobs read the
published gold tables of the source snapshot (``emporium.plans.gold``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.calendar import day_name, is_weekend, iso_weekday, key_to_date
from emporium.operators.rows import distinct_rows, lookup_join
from emporium.plans.gold import gold_fact, gold_orders
from emporium.plans.warehouse import FACT_ORDER_ITEMS_SQL, SILVER_PRODUCTS_SQL, silver_products
from emporium.sources.tables import Tables


def _revenue() -> F.Column:
    return F.col("price") + F.col("freight_value")


def _year_month(key: str = "purchase_date_key") -> list[F.Column]:
    return [(F.col(key) / 10000).cast("int").alias("year"), ((F.col(key) / 100) % 100).cast("int").alias("month")]


# --------------------------------------------------------------------------- headline figures

def kpi_summary(orders: DataFrame) -> DataFrame:
    """Revenue, orders, average order value and mean review (orders scoring above 0), from the order summary."""
    return orders.agg(
        F.sum("revenue").alias("revenue"), F.count("*").alias("orders"),
        F.avg(F.when(F.col("review_score") > 0, F.col("review_score"))).alias("avg_review"),
    ).select("revenue", "orders", F.try_divide("revenue", "orders").alias("avg_order_value"), "avg_review")


_FACT_CTE = f"f AS ({FACT_ORDER_ITEMS_SQL})"
_ORDERS_CTE = """og AS (SELECT order_id, max(customer_id) AS customer_id, max(order_status) AS order_status,
  max(purchase_date_key) AS purchase_date_key, max(delivered_customer_date_key) AS delivered_customer_date_key,
  max(estimated_delivery_date_key) AS estimated_delivery_date_key, max(payment_value_total) AS payment_value_total,
  max(payment_type_main) AS payment_type_main, max(review_score) AS review_score,
  sum(price + freight_value) AS revenue, count(*) AS items FROM f GROUP BY order_id)"""

KPI_SUMMARY_SQL = f"""
WITH {_FACT_CTE}, {_ORDERS_CTE}
SELECT sum(revenue) AS revenue, count(*) AS orders, sum(revenue) / nullif(count(*), 0) AS avg_order_value,
       avg(CASE WHEN review_score > 0 THEN review_score END) AS avg_review
FROM og
"""


# --------------------------------------------------------------------------- time trends

def monthly_trend(orders: DataFrame) -> DataFrame:
    """Revenue and orders per year and month of purchase, from the order summary."""
    return orders.groupBy(*_year_month()).agg(F.sum("revenue").alias("revenue"), F.count("*").alias("orders"))


MONTHLY_TREND_SQL = f"""
WITH {_FACT_CTE}
SELECT CAST(purchase_date_key // 10000 AS INTEGER) AS year, CAST((purchase_date_key // 100) % 100 AS INTEGER) AS month,
       sum(price + freight_value) AS revenue, count(DISTINCT order_id) AS orders
FROM f GROUP BY 1, 2
"""


def _months_before(column: str, months: int) -> F.Column:
    """The value of the calendar month that many months earlier, null if it has no row. The window holds monthly rows only."""
    return F.max(column).over(Window.orderBy(F.col("year") * 12 + F.col("month")).rangeBetween(-months, -months))


def mom_growth(trend: DataFrame) -> DataFrame:
    """Growth on the immediately preceding calendar month; a gap month gives null."""
    out = trend.withColumn("prev_revenue", _months_before("revenue", 1))
    growth = F.when(F.col("prev_revenue") != 0, (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue"))
    return out.select("year", "month", "revenue", "prev_revenue", growth.alias("growth"))


MOM_GROWTH_SQL = f"""
WITH t AS ({MONTHLY_TREND_SQL})
SELECT t.year, t.month, t.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue <> 0 THEN (t.revenue - p.revenue) / p.revenue END AS growth
FROM t LEFT JOIN t p ON (p.year * 12 + p.month) = (t.year * 12 + t.month) - 1
"""


def yoy_growth(trend: DataFrame) -> DataFrame:
    """Each month against the same month one year earlier."""
    out = trend.select("*", _months_before("revenue", 12).alias("revenue_prev_year"),
                       _months_before("orders", 12).alias("orders_prev_year"))
    growth = F.when(F.col("revenue_prev_year") != 0,
                    (F.col("revenue") - F.col("revenue_prev_year")) / F.col("revenue_prev_year"))
    return out.select("year", "month", "revenue", "orders", "revenue_prev_year", "orders_prev_year",
                      growth.alias("yoy_growth"))


YOY_GROWTH_SQL = f"""
WITH t AS ({MONTHLY_TREND_SQL})
SELECT t.year, t.month, t.revenue, t.orders, p.revenue AS revenue_prev_year, p.orders AS orders_prev_year,
       CASE WHEN p.revenue <> 0 THEN (t.revenue - p.revenue) / p.revenue END AS yoy_growth
FROM t LEFT JOIN t p ON p.year = t.year - 1 AND p.month = t.month
"""


# --------------------------------------------------------------------------- breakdowns

def revenue_by_state(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Revenue and orders per customer state; unknown customers form one null-state row.

    Reads the order summary, so the buyer join moves one row per order rather
    than one per item.
    """
    per_order = orders.select("order_id", "customer_id", "revenue")
    states = distinct_rows(buyers.select("customer_id", "customer_state"))
    joined = per_order.join(states, "customer_id", "left")
    return joined.groupBy("customer_state").agg(F.sum("revenue").alias("revenue"), F.count("*").alias("orders"))


REVENUE_BY_STATE_SQL = f"""
WITH {_FACT_CTE}, b AS (SELECT DISTINCT customer_id, customer_state FROM buyers)
SELECT b.customer_state, sum(f.price + f.freight_value) AS revenue, count(DISTINCT f.order_id) AS orders
FROM f LEFT JOIN b ON f.customer_id = b.customer_id GROUP BY b.customer_state
"""


def _with_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    lookup = products.select("product_id", F.col("product_category_name_english").alias("category"))
    return lookup_join(fact, lookup, "product_id", "left", derived=True)


def top_categories(fact: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` categories with the most revenue (null is a category), with item counts."""
    per_product = fact.groupBy("product_id").agg(F.sum(_revenue()).alias("revenue"), F.count("*").alias("items"))
    per_cat = _with_category(per_product, products).groupBy("category").agg(
        F.sum("revenue").alias("revenue"), F.sum("items").alias("items"))
    order = [F.col("revenue").desc(), F.col("category").asc_nulls_last()]
    top = per_cat.orderBy(*order).limit(n)
    # The window ranks at most n rows.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "category", "revenue", "items")


TOP_CATEGORIES_SQL = f"""
WITH {_FACT_CTE}, sp AS ({SILVER_PRODUCTS_SQL}),
c AS (SELECT sp.product_category_name_english AS category, sum(f.price + f.freight_value) AS revenue,
             count(*) AS items
      FROM f LEFT JOIN sp ON f.product_id = sp.product_id GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, category ASC NULLS LAST) AS INTEGER) AS rank,
       category, revenue, items
FROM c ORDER BY revenue DESC, category ASC NULLS LAST LIMIT 10
"""


def category_monthly_revenue(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, items and orders per category and purchase month."""
    per_order = _with_category(fact, products).groupBy("category", *_year_month(), "order_id").agg(
        F.sum(_revenue()).alias("revenue"), F.count("*").alias("items"))
    return per_order.groupBy("category", "year", "month").agg(
        F.sum("revenue").alias("revenue"), F.sum("items").alias("items"), F.count("*").alias("orders"))


CATEGORY_MONTHLY_REVENUE_SQL = f"""
WITH {_FACT_CTE}, sp AS ({SILVER_PRODUCTS_SQL})
SELECT sp.product_category_name_english AS category,
       CAST(f.purchase_date_key // 10000 AS INTEGER) AS year, CAST((f.purchase_date_key // 100) % 100 AS INTEGER) AS month,
       sum(f.price + f.freight_value) AS revenue, count(*) AS items, count(DISTINCT f.order_id) AS orders
FROM f LEFT JOIN sp ON f.product_id = sp.product_id GROUP BY 1, 2, 3
"""


def payment_mix(orders: DataFrame) -> DataFrame:
    """Orders, value (each order once) and order share per main payment type, from the order summary."""
    per_type = orders.groupBy("payment_type_main").agg(
        F.count("*").alias("orders"), F.sum("payment_value_total").alias("total_value"))
    # One row per payment type: the share's window spans a handful of rows.
    total = F.sum("orders").over(Window.partitionBy())
    return per_type.select("payment_type_main", "orders", "total_value", (F.col("orders") / total).alias("order_share"))


PAYMENT_MIX_SQL = f"""
WITH {_FACT_CTE}, {_ORDERS_CTE}
SELECT payment_type_main, count(*) AS orders, sum(payment_value_total) AS total_value,
       count(*) / sum(count(*)) OVER () AS order_share
FROM og GROUP BY payment_type_main
"""


def service_kpis(orders: DataFrame) -> DataFrame:
    """Delivery rate, mean review and on-time rate, from the order summary."""
    delivered = F.col("order_status") == "delivered"
    on_time = delivered & (F.col("delivered_customer_date_key") > 0) & (
        F.col("delivered_customer_date_key") <= F.col("estimated_delivery_date_key"))
    agg = orders.agg(
        F.count("*").alias("orders"), F.count_if(delivered).alias("_delivered"),
        F.avg(F.when(F.col("review_score") > 0, F.col("review_score"))).alias("avg_review"),
        F.count_if(on_time).alias("_on_time"))
    return agg.select("orders", F.try_divide(F.col("_delivered").cast("double"), "orders").alias("delivery_rate"),
                      "avg_review",
                      F.try_divide(F.col("_on_time").cast("double"), "_delivered").alias("on_time_rate"))


SERVICE_KPIS_SQL = f"""
WITH {_FACT_CTE}, {_ORDERS_CTE}
SELECT count(*) AS orders,
       count(*) FILTER (WHERE order_status = 'delivered') / nullif(count(*), 0) AS delivery_rate,
       avg(CASE WHEN review_score > 0 THEN review_score END) AS avg_review,
       count(*) FILTER (WHERE order_status = 'delivered' AND delivered_customer_date_key > 0
                        AND delivered_customer_date_key <= estimated_delivery_date_key)
         / nullif(count(*) FILTER (WHERE order_status = 'delivered'), 0) AS on_time_rate
FROM og
"""


def weekday_behavior(orders: DataFrame) -> DataFrame:
    """Orders per weekday of purchase, with each day's share and the weekend share, from the order summary."""
    d = key_to_date("purchase_date_key")
    per_day = orders.groupBy(
        iso_weekday(d).alias("day_of_week"), day_name(d).alias("day_name"), is_weekend(d).alias("is_weekend")
    ).agg(F.count("*").alias("orders"))
    # At most seven rows: the shares' windows are tiny.
    everything = Window.partitionBy()
    total = F.sum("orders").over(everything)
    weekend = F.sum(F.when(F.col("is_weekend") == 1, F.col("orders")).otherwise(0)).over(everything)
    return per_day.select("day_of_week", "day_name", "is_weekend", "orders",
                          (F.col("orders") / total).alias("order_share"), (weekend / total).alias("weekend_share"))


WEEKDAY_BEHAVIOR_SQL = f"""
WITH {_FACT_CTE}, {_ORDERS_CTE},
d AS (SELECT make_date(purchase_date_key // 10000, (purchase_date_key // 100) % 100, purchase_date_key % 100) AS pd
      FROM og),
w AS (SELECT CAST(isodow(pd) AS INTEGER) AS day_of_week, dayname(pd) AS day_name,
             CAST(CASE WHEN isodow(pd) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend, count(*) AS orders
      FROM d GROUP BY 1, 2, 3)
SELECT day_of_week, day_name, is_weekend, orders, orders / sum(orders) OVER () AS order_share,
       sum(CASE WHEN is_weekend = 1 THEN orders ELSE 0 END) OVER () / sum(orders) OVER () AS weekend_share
FROM w
"""


def seller_scorecard(fact: DataFrame, merchants: DataFrame) -> DataFrame:
    """Per seller: revenue, items, orders, on-time rate of delivered orders and mean review.

    Items are first reduced to (seller, order) pairs with map-side combining, so
    a seller holding a large share of all items is spread over tasks by order
    before the per-seller totals.
    """
    delivered = F.col("order_status") == "delivered"
    on_time = delivered & (F.col("delivered_customer_date_key") > 0) & (
        F.col("delivered_customer_date_key") <= F.col("estimated_delivery_date_key"))
    pairs = fact.groupBy("seller_id", "order_id").agg(
        F.sum(_revenue()).alias("revenue"), F.count("*").alias("items"),
        F.max(delivered.cast("int")).alias("_delivered"), F.max(on_time.cast("int")).alias("_on_time"),
        F.max("review_score").alias("_score"))
    per_seller = pairs.groupBy("seller_id").agg(
        F.sum("revenue").alias("revenue"), F.sum("items").alias("items"), F.count("*").alias("orders"),
        F.sum("_delivered").alias("_delivered"), F.sum("_on_time").alias("_on_time"),
        F.avg(F.when(F.col("_score") > 0, F.col("_score"))).alias("avg_review"))
    places = distinct_rows(merchants.select("seller_id", "seller_city", "seller_state")).dropDuplicates(["seller_id"])
    out = lookup_join(per_seller, places, "seller_id", "left")
    return out.select("seller_id", "seller_city", "seller_state", "revenue", "items", "orders",
                      F.try_divide(F.col("_on_time").cast("double"), F.col("_delivered")).alias("on_time_rate"),
                      "avg_review")


SELLER_SCORECARD_SQL = f"""
WITH {_FACT_CTE},
p AS (SELECT seller_id, order_id, sum(price + freight_value) AS revenue, count(*) AS items,
             max(CASE WHEN order_status = 'delivered' THEN 1 ELSE 0 END) AS d,
             max(CASE WHEN order_status = 'delivered' AND delivered_customer_date_key > 0
                       AND delivered_customer_date_key <= estimated_delivery_date_key THEN 1 ELSE 0 END) AS t,
             max(review_score) AS sc
      FROM f GROUP BY 1, 2),
s AS (SELECT seller_id, sum(revenue) AS revenue, sum(items) AS items, count(*) AS orders, sum(d) AS d, sum(t) AS t,
             avg(CASE WHEN sc > 0 THEN sc END) AS avg_review FROM p GROUP BY 1),
m AS (SELECT seller_id, min(seller_city) AS seller_city, min(seller_state) AS seller_state
      FROM (SELECT DISTINCT seller_id, seller_city, seller_state FROM merchants) GROUP BY 1)
SELECT s.seller_id, m.seller_city, m.seller_state, s.revenue, s.items, s.orders,
       CAST(s.t AS DOUBLE) / nullif(s.d, 0) AS on_time_rate, s.avg_review
FROM s LEFT JOIN m ON s.seller_id = m.seller_id
"""


def delivery_performance(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Per customer state: delivered orders, mean days from purchase to delivery, and the late share."""
    orders = orders.where((F.col("order_status") == "delivered") &
                                     (F.col("delivered_customer_date_key") > 0))
    states = distinct_rows(buyers.select("customer_id", "customer_state"))
    days = F.datediff(key_to_date("delivered_customer_date_key"), key_to_date("purchase_date_key"))
    late = F.col("delivered_customer_date_key") > F.col("estimated_delivery_date_key")
    joined = orders.select("order_id", "customer_id", days.alias("_days"), late.alias("_late")).join(
        states, "customer_id", "left")
    return joined.groupBy("customer_state").agg(
        F.count("*").alias("delivered_orders"), F.avg("_days").alias("avg_delivery_days"),
        (F.count_if("_late") / F.count("*")).alias("late_share"))


DELIVERY_PERFORMANCE_SQL = f"""
WITH {_FACT_CTE}, {_ORDERS_CTE}, b AS (SELECT DISTINCT customer_id, customer_state FROM buyers),
d AS (SELECT og.order_id, og.customer_id,
             date_diff('day', make_date(purchase_date_key // 10000, (purchase_date_key // 100) % 100,
                                        purchase_date_key % 100),
                       make_date(delivered_customer_date_key // 10000, (delivered_customer_date_key // 100) % 100,
                                 delivered_customer_date_key % 100)) AS days,
             delivered_customer_date_key > estimated_delivery_date_key AS late
      FROM og WHERE order_status = 'delivered' AND delivered_customer_date_key > 0)
SELECT b.customer_state, count(*) AS delivered_orders, avg(days) AS avg_delivery_days,
       count(*) FILTER (WHERE late) / count(*) AS late_share
FROM d LEFT JOIN b ON d.customer_id = b.customer_id GROUP BY b.customer_state
"""


# --------------------------------------------------------------------------- jobs over a source folder

def kpi_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpi_summary(gold_orders(spark, source_dir))


def monthly_trend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_trend(gold_orders(spark, source_dir))


def mom_growth_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return mom_growth(monthly_trend(gold_orders(spark, source_dir)))


def yoy_growth_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return yoy_growth(monthly_trend(gold_orders(spark, source_dir)))


def revenue_by_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_by_state(gold_orders(spark, source_dir), Tables(spark, source_dir).buyers)


def top_categories_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return top_categories(gold_fact(spark, source_dir), silver_products(t.catalog, t.category_names))


def category_monthly_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return category_monthly_revenue(gold_fact(spark, source_dir), silver_products(t.catalog, t.category_names))


def payment_mix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return payment_mix(gold_orders(spark, source_dir))


def service_kpis_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return service_kpis(gold_orders(spark, source_dir))


def weekday_behavior_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return weekday_behavior(gold_orders(spark, source_dir))


def seller_scorecard_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return seller_scorecard(gold_fact(spark, source_dir), Tables(spark, source_dir).merchants)


def delivery_performance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery_performance(gold_orders(spark, source_dir), Tables(spark, source_dir).buyers)
