"""Shipping lanes between seller and customer states: freight, distance and delivery time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.rows import distinct_rows
from emporium.sources.tables import SPECS, Tables

EARTH_RADIUS_KM = 6371


def zip_centres(geo: DataFrame) -> DataFrame:
    """Mean latitude and longitude of each zip prefix, over its distinct points with both coordinates."""
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    complete = lat.isNotNull() & ~F.isnan(lat) & lng.isNotNull() & ~F.isnan(lng)
    return distinct_rows(geo).where(complete).groupBy(F.col("geolocation_zip_code_prefix").alias("zip")).agg(
        F.avg(lat).alias("lat"), F.avg(lng).alias("lng"))


def great_circle_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Distance on a sphere by the haversine formula."""
    half = F.sin(F.radians(lat_b - lat_a) / 2) ** 2 + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.sin(F.radians(lng_b - lng_a) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(half))


def shipping_lanes(orders: DataFrame, items: DataFrame, buyers: DataFrame, merchants: DataFrame, geo: DataFrame) -> DataFrame:
    """Items, mean freight, distance and delivery days of each pair of seller state and customer state.

    Items are summed per seller and customer zip prefix before sellers and map points are looked up, so a seller
    or prefix with many items meets those joins with few rows.
    """
    customers = distinct_rows(buyers, SPECS["buyers"].key).select("customer_id", "customer_state", F.col("customer_zip_code_prefix").alias("customer_zip"))
    sellers = distinct_rows(merchants, SPECS["merchants"].key).select("seller_id", "seller_state", F.col("seller_zip_code_prefix").alias("seller_zip"))
    days = F.datediff(F.to_date("order_delivered_customer_date"), F.to_date("order_purchase_timestamp"))
    shipped = distinct_rows(orders, SPECS["order_headers"].key).select("order_id", "customer_id", days.alias("days"))
    sold = distinct_rows(items, SPECS["order_lines"].key).select("order_id", "seller_id", "freight_value")
    grouped = sold.join(shipped, "order_id").join(customers, "customer_id", "left").groupBy("seller_id", "customer_state", "customer_zip").agg(
        F.count("*").alias("items"), F.sum("freight_value").alias("freight"), F.count("freight_value").alias("with_freight"),
        F.sum("days").alias("days"), F.count("days").alias("with_days"))
    centres = zip_centres(geo)
    placed = (grouped.join(sellers, "seller_id", "left")
              .join(centres.select(F.col("zip").alias("seller_zip"), F.struct("lat", "lng").alias("a")), "seller_zip", "left")
              .join(centres.select(F.col("zip").alias("customer_zip"), F.struct("lat", "lng").alias("b")), "customer_zip", "left")
              .withColumn("km", great_circle_km(F.col("a.lat"), F.col("a.lng"), F.col("b.lat"), F.col("b.lng"))))
    with_km = F.sum(F.when(F.col("km").isNotNull(), F.col("items")))
    return placed.groupBy("seller_state", "customer_state").agg(
        F.sum("items").alias("items"), F.try_divide(F.sum("freight"), F.sum("with_freight")).alias("mean_freight"),
        F.try_divide(F.sum(F.col("km") * F.col("items")), with_km).alias("mean_distance_km"),
        F.try_divide(F.sum("days").cast("double"), F.sum("with_days")).alias("mean_delivery_days"))


SHIPPING_LANES_SQL = f"""
WITH g AS (SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
           FROM (SELECT DISTINCT * FROM geo_points)
           WHERE geolocation_lat IS NOT NULL AND NOT isnan(geolocation_lat)
             AND geolocation_lng IS NOT NULL AND NOT isnan(geolocation_lng) GROUP BY 1),
x AS (SELECT s.seller_state, b.customer_state, i.freight_value,
             date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS days,
             2 * {EARTH_RADIUS_KM} * asin(sqrt(sin(radians(gb.lat - ga.lat) / 2) ^ 2
               + cos(radians(ga.lat)) * cos(radians(gb.lat)) * sin(radians(gb.lng - ga.lng) / 2) ^ 2)) AS km
      FROM (SELECT DISTINCT * FROM order_lines) i
      JOIN (SELECT DISTINCT * FROM order_headers) o ON i.order_id = o.order_id
      LEFT JOIN (SELECT DISTINCT * FROM merchants) s ON i.seller_id = s.seller_id
      LEFT JOIN (SELECT DISTINCT * FROM buyers) b ON o.customer_id = b.customer_id
      LEFT JOIN g ga ON s.seller_zip_code_prefix = ga.zip
      LEFT JOIN g gb ON b.customer_zip_code_prefix = gb.zip)
SELECT seller_state, customer_state, count(*) AS items, avg(freight_value) AS mean_freight,
       avg(km) AS mean_distance_km, avg(days) AS mean_delivery_days
FROM x GROUP BY 1, 2
"""


def shipping_lanes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return shipping_lanes(t.order_headers, t.order_lines, t.buyers, t.merchants, t.geo_points)
