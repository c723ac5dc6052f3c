"""Features for forecasting, segmentation and anomaly detection.

All series builders take optional ``keys`` so that many series (per state,
per seller) are computed at once; with no keys they give the single
marketplace-wide series. Windows are partitioned by the series keys and run
over already-aggregated monthly or daily rows, never over order-level data.
Global statistics are applied as scalar subqueries, not cross joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.calendar import key_to_date
from emporium.operators.rows import distinct_rows
from emporium.plans.warehouse import FACT_ORDER_ITEMS_SQL
from emporium.sources.sinks import written_once
from emporium.sources.tables import SPECS, Tables

RFM_FEATURES = ("recency", "frequency", "monetary", "avg_order_value")
FORECAST_FEATURES = ("time_idx", "month_num", "lag_1", "lag_2", "lag_3")


# --------------------------------------------------------------------------- base sales and series

def base_sales(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Delivered orders that have payments, with the sum of their payments."""
    delivered = distinct_rows(orders.where(F.col("order_status") == "delivered"), SPECS["order_headers"].key).select(
        "order_id", "customer_id", "order_purchase_timestamp")
    paid = distinct_rows(payments, SPECS["payments"].key).groupBy("order_id").agg(F.sum("payment_value").alias("payment_value"))
    return delivered.join(paid, "order_id", "inner")


BASE_SALES_SQL = """
SELECT o.order_id, o.customer_id, o.order_purchase_timestamp, p.payment_value
FROM (SELECT DISTINCT * FROM order_headers) o
JOIN (SELECT order_id, sum(payment_value) AS payment_value FROM (SELECT DISTINCT * FROM payments) GROUP BY order_id) p
  ON o.order_id = p.order_id
WHERE o.order_status = 'delivered'
"""


def monthly_revenue(sales: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Revenue per calendar month of purchase; months without sales have no row."""
    ts = F.col("order_purchase_timestamp")
    return sales.groupBy(*keys, F.date_format(ts, "yyyy-MM").alias("month"),
                         F.trunc(F.to_date(ts), "month").alias("month_date")).agg(
        F.sum("payment_value").alias("revenue"))


MONTHLY_REVENUE_SQL = f"""
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month,
       CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month_date, sum(payment_value) AS revenue
FROM ({BASE_SALES_SQL}) GROUP BY 1, 2
"""


def daily_revenue(sales: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Revenue per calendar date of purchase; days without sales are absent."""
    return sales.groupBy(*keys, F.to_date("order_purchase_timestamp").alias("date")).agg(
        F.sum("payment_value").alias("revenue"))


DAILY_REVENUE_SQL = f"""
SELECT CAST(order_purchase_timestamp AS DATE) AS date, sum(payment_value) AS revenue
FROM ({BASE_SALES_SQL}) GROUP BY 1
"""


def monthly_features(monthly: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Time index, month of year and lags 1-3 by position; rows lacking a lag are dropped.

    Lags follow row positions, so a missing month is jumped over rather than
    filled, and the first kept row has ``time_idx`` 3.
    """
    w = Window.partitionBy(*keys).orderBy("month_date")
    out = monthly.select(
        *keys, "month", "revenue", "month_date",
        F.month("month_date").alias("month_num"),
        (F.row_number().over(w) - 1).cast("int").alias("time_idx"),
        *[F.lag("revenue", k).over(w).alias(f"lag_{k}") for k in (1, 2, 3)])
    return out.na.drop(subset=["lag_1", "lag_2", "lag_3"])


MONTHLY_FEATURES_SQL = f"""
WITH m AS ({MONTHLY_REVENUE_SQL}),
f AS (SELECT month, revenue, month_date, CAST(month(month_date) AS INTEGER) AS month_num,
             CAST(row_number() OVER (ORDER BY month_date) - 1 AS INTEGER) AS time_idx,
             lag(revenue, 1) OVER (ORDER BY month_date) AS lag_1,
             lag(revenue, 2) OVER (ORDER BY month_date) AS lag_2,
             lag(revenue, 3) OVER (ORDER BY month_date) AS lag_3
      FROM m)
SELECT * FROM f WHERE lag_1 IS NOT NULL AND lag_2 IS NOT NULL AND lag_3 IS NOT NULL
"""


def time_split(features: DataFrame, test_size: float = 0.2, keys: Sequence[str] = ()) -> DataFrame:
    """Label the first ``floor(n * (1 - test_size))`` rows of each series 'train', the rest 'test'."""
    w = Window.partitionBy(*keys).orderBy("month_date")
    n = F.count("*").over(Window.partitionBy(*keys))
    cut = F.floor(n * F.lit(1.0 - test_size))
    return features.withColumn("split", F.when(F.row_number().over(w) <= cut, "train").otherwise("test"))


TIME_SPLIT_SQL = f"""
SELECT month, month_date,
       CASE WHEN row_number() OVER (ORDER BY month_date) <= floor(count(*) OVER () * 0.8) THEN 'train' ELSE 'test' END
         AS split
FROM ({MONTHLY_FEATURES_SQL})
"""


# --------------------------------------------------------------------------- segmentation features

def rfm_features(sales: DataFrame, buyers: DataFrame) -> DataFrame:
    """Recency, frequency, monetary value and average order value per person.

    The snapshot (latest purchase plus one day) is taken over all base sales
    before orders without a known person are left out.
    """
    snapshot = sales.select(F.max("order_purchase_timestamp") + F.expr("INTERVAL 1 DAY")).scalar()
    # Base sales hold one row per order and the person lookup is distinct, so
    # counting rows per person counts distinct orders.
    people = distinct_rows(buyers.select("customer_id", "customer_unique_id"))
    with_person = sales.join(people, "customer_id", "inner").where(F.col("customer_unique_id").isNotNull())
    per = with_person.groupBy("customer_unique_id").agg(
        F.max("order_purchase_timestamp").alias("_last"), F.count("*").alias("_orders"),
        F.sum("payment_value").alias("monetary"))
    return per.select(
        "customer_unique_id",
        F.timestamp_diff("DAY", F.col("_last"), snapshot).cast("int").alias("recency"),
        F.col("_orders").cast("int").alias("frequency"),
        "monetary",
        (F.col("monetary") / F.col("_orders")).alias("avg_order_value"))


RFM_FEATURES_SQL = f"""
WITH s AS ({BASE_SALES_SQL}),
snap AS (SELECT max(order_purchase_timestamp) + INTERVAL 1 DAY AS t FROM s),
b AS (SELECT DISTINCT customer_id, customer_unique_id FROM buyers),
j AS (SELECT b.customer_unique_id, s.* FROM s JOIN b ON s.customer_id = b.customer_id
      WHERE b.customer_unique_id IS NOT NULL)
SELECT customer_unique_id,
       CAST(date_sub('day', max(order_purchase_timestamp), (SELECT t FROM snap)) AS INTEGER) AS recency,
       CAST(count(DISTINCT order_id) AS INTEGER) AS frequency, sum(payment_value) AS monetary,
       sum(payment_value) / count(DISTINCT order_id) AS avg_order_value
FROM j GROUP BY customer_unique_id
"""


def customer_retention(sales: DataFrame, buyers: DataFrame) -> DataFrame:
    """Customers and revenue of each monthly cohort of new customers, by months since their first order.

    Orders are first summed per person and month, so the window that finds a person's first month holds one
    row a month, however many orders the person placed.
    """
    people = distinct_rows(buyers.select("customer_id", "customer_unique_id")).where(F.col("customer_unique_id").isNotNull())
    active = sales.join(people, "customer_id").groupBy(
        "customer_unique_id", F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month")).agg(
        F.sum("payment_value").alias("revenue"))
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))
    since = F.months_between("month", "cohort_month").cast("int")
    cohorts = active.withColumn("cohort_month", first).groupBy("cohort_month", since.alias("months_since")).agg(
        F.count("*").alias("customers"), F.sum("revenue").alias("revenue"))
    everyone = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.select("cohort_month", "months_since", "customers", (F.col("customers") / everyone).alias("retention"), "revenue")


CUSTOMER_RETENTION_SQL = f"""
WITH s AS ({BASE_SALES_SQL}),
b AS (SELECT DISTINCT customer_id, customer_unique_id AS person FROM buyers WHERE customer_unique_id IS NOT NULL),
o AS (SELECT b.person, CAST(date_trunc('month', s.order_purchase_timestamp) AS DATE) AS month, s.payment_value
      FROM s JOIN b ON s.customer_id = b.customer_id),
c AS (SELECT person, min(month) AS cohort_month FROM o GROUP BY 1),
n AS (SELECT cohort_month, count(*) AS people FROM c GROUP BY 1)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, o.month) AS INTEGER) AS months_since,
       count(DISTINCT o.person) AS customers, count(DISTINCT o.person) / any_value(n.people) AS retention,
       sum(o.payment_value) AS revenue
FROM o JOIN c ON o.person = c.person JOIN n ON c.cohort_month = n.cohort_month GROUP BY 1, 2
"""


def fit_scaler(df: DataFrame, cols: Sequence[str] = RFM_FEATURES) -> DataFrame:
    """Mean and population deviation of each column: a one-row table of fitted statistics."""
    return df.agg(*[F.avg(c).alias(f"{c}_mean") for c in cols],
                  *[F.stddev_pop(c).alias(f"{c}_std") for c in cols])


def apply_scaler(df: DataFrame, stats: dict[str, float], cols: Sequence[str] = RFM_FEATURES) -> DataFrame:
    """Scale with fitted statistics: (x - mean) / std, or x - mean for a zero deviation."""
    out = []
    for c in cols:
        mean, std = stats[f"{c}_mean"], stats[f"{c}_std"]
        centred = F.col(c).cast("double") - F.lit(mean)
        out.append((centred / F.lit(std) if std else centred).alias(c))
    keep = [c for c in df.columns if c not in cols]
    return df.select(*keep, *out)


def scaler_stats(stats_df: DataFrame) -> dict[str, float]:
    """The fitted statistics as numbers (one row of at most a few columns)."""
    row = stats_df.first()
    return {k: (float(v) if v is not None else 0.0) for k, v in row.asDict().items()}


def standardize(rfm: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Scaled features per person and the one-row statistics table used to scale them."""
    stats_df = fit_scaler(rfm)
    scaled = apply_scaler(rfm, scaler_stats(stats_df))
    return scaled.select("customer_unique_id", *RFM_FEATURES), stats_df


STANDARDIZE_SQL = f"""
WITH r AS ({RFM_FEATURES_SQL}),
s AS (SELECT avg(recency) AS mr, stddev_pop(recency) AS sr, avg(frequency) AS mf, stddev_pop(frequency) AS sf,
             avg(monetary) AS mm, stddev_pop(monetary) AS sm, avg(avg_order_value) AS ma,
             stddev_pop(avg_order_value) AS sa FROM r)
SELECT customer_unique_id,
       CASE WHEN sr = 0 THEN recency - mr ELSE (recency - mr) / sr END AS recency,
       CASE WHEN sf = 0 THEN frequency - mf ELSE (frequency - mf) / sf END AS frequency,
       CASE WHEN sm = 0 THEN monetary - mm ELSE (monetary - mm) / sm END AS monetary,
       CASE WHEN sa = 0 THEN avg_order_value - ma ELSE (avg_order_value - ma) / sa END AS avg_order_value
FROM r, s
"""


# --------------------------------------------------------------------------- z-score detector

def zscore_anomalies(daily: DataFrame, threshold: float = 2.5) -> DataFrame:
    """Flag days whose revenue is more than ``threshold`` sample deviations below the mean."""
    mean = daily.select(F.avg("revenue")).scalar()
    std = daily.select(F.stddev_samp("revenue")).scalar()
    z = F.when(std.isNull() | (std == 0), F.lit(0.0)).otherwise((F.col("revenue") - mean) / std)
    out = daily.select("date", "revenue", z.alias("z_score"))
    return out.withColumn("is_anomaly", (F.col("z_score") < -threshold).cast("int"))


def zscore_sql(threshold: float = 2.5) -> str:
    return f"""
WITH d AS ({DAILY_REVENUE_SQL}),
s AS (SELECT avg(revenue) AS m, stddev_samp(revenue) AS sd FROM d),
z AS (SELECT date, revenue, CASE WHEN sd IS NULL OR sd = 0 THEN 0.0 ELSE (revenue - m) / sd END AS z_score FROM d, s)
SELECT date, revenue, z_score, CAST(z_score < -{threshold} AS INTEGER) AS is_anomaly FROM z
"""


ZSCORE_ANOMALIES_SQL = zscore_sql(2.5)


def anomaly_summary(scored: DataFrame, model_name: str = "zscore") -> DataFrame:
    """Points scored, anomalies flagged and their ratio (0.0 when there are no points)."""
    agg = scored.agg(F.count("*").alias("n_points"), F.coalesce(F.sum("is_anomaly"), F.lit(0)).cast("long")
                     .alias("n_anomalies"))
    ratio = F.coalesce(F.try_divide(F.col("n_anomalies").cast("double"), F.col("n_points")), F.lit(0.0))
    return agg.select(F.lit(model_name).alias("model_name"), "n_points", "n_anomalies", ratio.alias("anomaly_ratio"))


ANOMALY_SUMMARY_SQL = f"""
SELECT 'zscore' AS model_name, count(*) AS n_points, coalesce(sum(is_anomaly), 0) AS n_anomalies,
       coalesce(sum(is_anomaly) / nullif(count(*), 0), 0.0) AS anomaly_ratio
FROM ({zscore_sql(1.0)})
"""

# Candidate thresholds of the z-score detector, in order, and the anomaly ratio aimed at.
ZSCORE_CANDIDATES = (1.0, 1.5, 2.0, 2.5, 3.0)
TARGET_RATIO = 0.02


def zscore_selection(daily: DataFrame, thresholds: Sequence[float] = ZSCORE_CANDIDATES,
                     target: float = TARGET_RATIO) -> DataFrame:
    """Rank z-score thresholds by |ratio - target|, ties to the earlier candidate.

    The series is scored once and every candidate is counted in the same pass.
    """
    scored = zscore_anomalies(daily, 0.0)
    counts = scored.agg(F.count("*").alias("n"), *[
        F.count_if(F.col("z_score") < -t).alias(f"c{i}") for i, t in enumerate(thresholds)])
    stack = ", ".join(f"{i + 1}, CAST({t} AS DOUBLE), c{i}" for i, t in enumerate(thresholds))
    long = counts.selectExpr("n", f"stack({len(thresholds)}, {stack}) AS (candidate_order, threshold, flagged)")
    ratio = F.coalesce(F.try_divide(F.col("flagged").cast("double"), F.col("n")), F.lit(0.0))
    cands = long.select(F.col("candidate_order").cast("int"), "threshold", ratio.alias("anomaly_ratio"))
    cands = cands.withColumn("loss", F.abs(F.col("anomaly_ratio") - F.lit(target)))
    # Five rows: the ranking window is tiny.
    rank = F.row_number().over(Window.orderBy("loss", "candidate_order")).cast("int")
    return cands.withColumn("rank", rank).withColumn("selected", F.col("rank") == 1)


MODEL_SELECTION_SQL = f"""
WITH z AS ({zscore_sql(0.0)}),
c AS (SELECT * FROM (VALUES (1, 1.0), (2, 1.5), (3, 2.0), (4, 2.5), (5, 3.0)) t(candidate_order, threshold)),
r AS (SELECT c.candidate_order, c.threshold,
             coalesce((SELECT count(*) FILTER (WHERE z_score < -c.threshold) FROM z)
                      / nullif((SELECT count(*) FROM z), 0), 0.0) AS anomaly_ratio FROM c)
SELECT CAST(candidate_order AS INTEGER) AS candidate_order, CAST(threshold AS DOUBLE) AS threshold, anomaly_ratio,
       abs(anomaly_ratio - 0.02) AS loss,
       CAST(row_number() OVER (ORDER BY abs(anomaly_ratio - 0.02), candidate_order) AS INTEGER) AS rank,
       row_number() OVER (ORDER BY abs(anomaly_ratio - 0.02), candidate_order) = 1 AS selected
FROM r
"""


# --------------------------------------------------------------------------- many series at once

def state_sales(sales: DataFrame, buyers: DataFrame) -> DataFrame:
    """Base sales with the buyer's state; orders of unknown customers are left out."""
    states = distinct_rows(buyers.select("customer_id", "customer_state"))
    return sales.join(states, "customer_id", "inner")


def state_monthly_features(sales: DataFrame, buyers: DataFrame) -> DataFrame:
    keys = ["customer_state"]
    return monthly_features(monthly_revenue(state_sales(sales, buyers), keys), keys)


STATE_MONTHLY_FEATURES_SQL = f"""
WITH s AS ({BASE_SALES_SQL}),
b AS (SELECT DISTINCT customer_id, customer_state FROM buyers),
m AS (SELECT b.customer_state, strftime(s.order_purchase_timestamp, '%Y-%m') AS month,
             CAST(date_trunc('month', s.order_purchase_timestamp) AS DATE) AS month_date,
             sum(s.payment_value) AS revenue
      FROM s JOIN b ON s.customer_id = b.customer_id GROUP BY 1, 2, 3),
f AS (SELECT customer_state, month, revenue, month_date, CAST(month(month_date) AS INTEGER) AS month_num,
             CAST(row_number() OVER (PARTITION BY customer_state ORDER BY month_date) - 1 AS INTEGER) AS time_idx,
             lag(revenue, 1) OVER (PARTITION BY customer_state ORDER BY month_date) AS lag_1,
             lag(revenue, 2) OVER (PARTITION BY customer_state ORDER BY month_date) AS lag_2,
             lag(revenue, 3) OVER (PARTITION BY customer_state ORDER BY month_date) AS lag_3
      FROM m)
SELECT * FROM f WHERE lag_1 IS NOT NULL AND lag_2 IS NOT NULL AND lag_3 IS NOT NULL
"""


def seller_daily_anomalies(fact: DataFrame, threshold: float = 2.5) -> DataFrame:
    """Per-seller z-score detector on each seller's own daily revenue.

    Revenue is first summed per (seller, day) with map-side combining, so a
    seller with a large share of all items contributes one row per day; the
    per-seller statistics are a grouped aggregate joined back on the seller.
    """
    daily = fact.groupBy("seller_id", key_to_date("purchase_date_key").alias("date")).agg(
        F.sum(F.col("price") + F.col("freight_value")).alias("revenue"))
    stats = daily.groupBy("seller_id").agg(F.avg("revenue").alias("_mean"), F.stddev_samp("revenue").alias("_std"))
    z = F.when(F.col("_std").isNull() | (F.col("_std") == 0), F.lit(0.0)).otherwise(
        (F.col("revenue") - F.col("_mean")) / F.col("_std"))
    return daily.join(stats, "seller_id").select(
        "seller_id", "date", "revenue", z.alias("z_score"), (z < -threshold).cast("int").alias("is_anomaly"))


SELLER_DAILY_ANOMALIES_SQL = f"""
WITH f AS ({FACT_ORDER_ITEMS_SQL}),
d AS (SELECT seller_id, make_date(purchase_date_key // 10000, (purchase_date_key // 100) % 100, purchase_date_key % 100)
             AS date, sum(price + freight_value) AS revenue FROM f GROUP BY 1, 2),
s AS (SELECT seller_id, avg(revenue) AS m, stddev_samp(revenue) AS sd FROM d GROUP BY 1),
z AS (SELECT d.seller_id, d.date, d.revenue,
             CASE WHEN s.sd IS NULL OR s.sd = 0 THEN 0.0 ELSE (d.revenue - s.m) / s.sd END AS z_score
      FROM d JOIN s ON d.seller_id = s.seller_id)
SELECT seller_id, date, revenue, z_score, CAST(z_score < -2.5 AS INTEGER) AS is_anomaly FROM z
"""


# --------------------------------------------------------------------------- jobs over a source folder

def sales_from_tables(t: Tables) -> DataFrame:
    return base_sales(t.order_headers, t.payments)


def monthly_features_from_tables(t: Tables) -> DataFrame:
    return monthly_features(monthly_revenue(sales_from_tables(t)))


def base_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_from_tables(Tables(spark, source_dir))


def monthly_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_revenue(sales_from_tables(Tables(spark, source_dir)))


def daily_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_revenue(sales_from_tables(Tables(spark, source_dir)))


def monthly_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_features_from_tables(Tables(spark, source_dir))


def time_split_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return time_split(monthly_features_from_tables(Tables(spark, source_dir))).select("month", "month_date", "split")


def rfm_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return rfm_features(sales_from_tables(t), t.buyers)


def customer_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return customer_retention(sales_from_tables(t), t.buyers)


def standardize_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from emporium.plans.segmentation import save_scaler
    from emporium.session import new_workspace
    t = Tables(spark, source_dir)
    scaled, stats = standardize(written_once(rfm_features(sales_from_tables(t), t.buyers), "rfm"))
    save_scaler(stats, new_workspace(spark, "scaler"))
    return scaled


def zscore_anomalies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return zscore_anomalies(daily_revenue(sales_from_tables(Tables(spark, source_dir))))


def anomaly_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return anomaly_summary(zscore_anomalies(daily_revenue(sales_from_tables(Tables(spark, source_dir))), 1.0))


def model_selection_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return zscore_selection(daily_revenue(sales_from_tables(Tables(spark, source_dir))))


def state_monthly_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return state_monthly_features(sales_from_tables(t), t.buyers)


def seller_daily_anomalies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from emporium.plans.gold import gold_fact
    return seller_daily_anomalies(gold_fact(spark, source_dir))
