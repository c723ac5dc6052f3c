"""Alerts on payments whose value lies far from the earlier payments of their type, while orders stream in.

The stream's state remembers each payment and the batch that counted it, so a repeated message changes nothing. Counted payments
add to a small table of figures per type and day, kept anew after each batch. A payment is compared with the days before
its own, which are complete when it arrives, so it does not matter where the stream is cut. A batch that runs again
replaces its own figures and alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.cleaning import BRONZE_NULL_TOKENS, as_double, nullify_tokens
from emporium.session import DISK_STATE, new_workspace, session_settings
from emporium.sources.messages import TOPIC_FIELDS, bronze_value, decode
from emporium.streaming.daily_sales import _finished_batches

ALERTS = "order_id string, payment_sequential int, payment_type string, payment_value double, alert_date date, z_score double"
DAYS = "payment_type string, date date, n long, total double, squares double, least double, most double"


def payment_messages(messages: DataFrame) -> DataFrame:
    """Payments with an order and a finite value, as bronze reads them, and the place of each message."""
    decoded = decode(messages, "topic_order_payments").where("_object")
    fields = [bronze_value(f, F.col("_f")[f.name]).alias(f.name) for f in TOPIC_FIELDS["topic_order_payments"]
              if f.name in ("order_id", "payment_sequential", "payment_type")]
    value = as_double(nullify_tokens(F.col("_f.payment_value"), BRONZE_NULL_TOKENS))
    return (decoded.select(*fields, value.alias("payment_value"), F.to_date("timestamp").alias("alert_date"),
                           F.unix_micros(F.col("timestamp").cast("timestamp")).alias("sent"), "partition", "offset")
            .where((F.col("order_id") != "") & (F.abs("payment_value") < float("inf"))))


def first_messages(payments: DataFrame) -> DataFrame:
    """The earliest message of each payment that no earlier batch of the stream has counted.

    Within a batch the current time stands still, also when the batch runs again, so it tells batches apart: a payment is
    new if its first and its latest message came at the same one.
    """
    columns = ["order_id", "payment_sequential", "payment_type", "payment_value", "alert_date"]
    return (payments.withColumn("batch", F.current_timestamp()).groupBy("order_id", "payment_sequential")
            .agg(F.min_by(F.struct(*columns), F.struct("sent", "partition", "offset")).alias("first"),
                 F.min("batch").alias("counted"), F.max("batch").alias("latest"))
            .where("counted = latest").select("first.*"))


def merged(parts: DataFrame, *keys: str) -> DataFrame:
    """Figures of groups from those of their parts; ``squares`` are squared distances from the mean."""
    group = Window.partitionBy(*keys)
    mean = F.sum("total").over(group) / F.sum("n").over(group)
    return parts.withColumn("mean", mean).groupBy(*keys).agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"),
        F.sum(F.col("squares") + F.col("n") * (F.col("total") / F.col("n") - F.col("mean")) ** 2).alias("squares"),
        F.min("least").alias("least"), F.max("most").alias("most"))


def day_figures(payments: DataFrame) -> DataFrame:
    value = F.col("payment_value")
    return payments.groupBy("payment_type", F.col("alert_date").alias("date")).agg(
        F.count("*").alias("n"), F.sum(value).alias("total"), (F.var_pop(value) * F.count("*")).alias("squares"),
        F.min(value).alias("least"), F.max(value).alias("most"))


def alerts(payments: DataFrame, days: DataFrame, threshold: float) -> DataFrame:
    """Payments more than ``threshold`` sample deviations from the mean of all earlier days of their type.

    Types with fewer than two earlier payments, or with equal ones only, give no alert.
    """
    wanted = payments.select("payment_type", "alert_date").distinct()
    earlier = merged(wanted.join(days, "payment_type").where("date < alert_date"), "payment_type", "alert_date")
    z = (F.col("payment_value") - F.col("total") / F.col("n")) / F.sqrt(F.col("squares") / (F.col("n") - 1))
    return (payments.join(earlier.where("n > 1 and least < most"), ["payment_type", "alert_date"])
            .withColumn("z_score", z).where(F.abs("z_score") > threshold)
            .select("order_id", "payment_sequential", "payment_type", "payment_value", "alert_date", "z_score"))


def start_payment_alerts(messages: DataFrame, root: str, checkpoint: str, threshold: float = 3.0, available_now: bool = True,
                         processing_time: str = "10 seconds"):
    """Write the alerts of each batch under ``root``; messages must arrive in the order of their time."""
    def judge(payments: DataFrame, batch_id: int) -> None:
        spark, payments = payments.sparkSession, payments.persist()
        done = {number: path for number, path in _finished_batches(spark, f"{root}/days").items() if number < batch_id}
        before = spark.read.schema(DAYS).parquet(done[max(done)]) if done else spark.createDataFrame([], DAYS)
        days = f"{root}/days/batch={batch_id}"
        merged(before.unionByName(day_figures(payments)), "payment_type", "date").repartition(1).write.mode("overwrite").parquet(days)
        alerts(payments, spark.read.schema(DAYS).parquet(days), threshold).write.mode("overwrite").parquet(f"{root}/alerts/batch={batch_id}")
        payments.unpersist()

    writer = first_messages(payment_messages(messages)).writeStream.outputMode("update").foreachBatch(judge).option("checkpointLocation", checkpoint)
    with session_settings(messages.sparkSession, DISK_STATE):
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    finished = list(_finished_batches(spark, f"{root}/alerts").values())
    return spark.read.schema(ALERTS).parquet(*finished) if finished else spark.createDataFrame([], ALERTS)


def stream_payment_alerts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from emporium.streaming.jobs import message_stream
    root = new_workspace(spark, "payment-alerts")
    start_payment_alerts(message_stream(spark, source_dir), root, f"{root}/checkpoint").awaitTermination()
    return read_alerts(spark, root)


PAYMENT_ALERTS_SQL = """
WITH read AS (
  SELECT value ->> 'order_id' AS order_id, coalesce(TRY_CAST(trunc(TRY_CAST(value ->> 'payment_sequential' AS DOUBLE)) AS INTEGER), 0) AS payment_sequential,
         CASE WHEN value ->> 'payment_type' IN ('nan', 'None', 'NaT') THEN '' ELSE coalesce(value ->> 'payment_type', '') END AS payment_type,
         TRY_CAST(value ->> 'payment_value' AS DOUBLE) AS payment_value, CAST("timestamp" AS DATE) AS alert_date, "timestamp", "partition", "offset"
  FROM (SELECT * FROM topic_messages WHERE topic = 'topic_order_payments' AND json_valid(value) AND json_type(value) = 'OBJECT')),
counted AS (SELECT * FROM read WHERE order_id NOT IN ('nan', 'None', 'NaT', '') AND isfinite(payment_value)
            QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY "timestamp", "partition", "offset") = 1),
days AS (SELECT DISTINCT payment_type, alert_date FROM counted),
earlier AS (SELECT d.payment_type, d.alert_date, avg(payment_value) AS mean, stddev_samp(payment_value) AS deviation
            FROM days d JOIN counted c ON d.payment_type = c.payment_type AND c.alert_date < d.alert_date
            GROUP BY ALL HAVING count(*) > 1 AND min(payment_value) < max(payment_value))
SELECT order_id, payment_sequential, payment_type, payment_value, alert_date, (payment_value - mean) / deviation AS z_score
FROM counted JOIN earlier USING (payment_type, alert_date) WHERE abs((payment_value - mean) / deviation) > 3
"""
