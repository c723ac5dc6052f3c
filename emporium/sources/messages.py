"""The order message stream: topic specs, decoding and the two cleaning rule sets.

Each message is ``(topic, partition, offset, timestamp, value)`` where
``value`` is one flat JSON object with every value as a string. Bronze casts
missing or bad values to column defaults; the operational store nulls more
spellings and rejects rows that break its column constraints.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.functions.cleaning import (BRONZE_NULL_TOKENS, OPERATIONAL_NULL_TOKENS, as_double, is_plain_integer,
                                         nullify_tokens, parse_timestamp, truncating_int)


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # "str", "int", "float" or "datetime"
    nullable: bool = False
    default: object = None

    @property
    def spark_type(self) -> T.DataType:
        return {"str": T.StringType(), "int": T.IntegerType(), "float": T.DoubleType(),
                "datetime": T.TimestampNTZType()}[self.kind]


def _s(name):
    return Field(name, "str", False, "")


def _i(name):
    return Field(name, "int", False, 0)


def _f(name):
    return Field(name, "float", False, 0.0)


def _ts(name, nullable=True):
    return Field(name, "datetime", nullable, None)


# Fields of each topic with bronze nullability and defaults.
TOPIC_FIELDS: dict[str, tuple[Field, ...]] = {
    "topic_orders": (
        _s("order_id"), _s("customer_id"), _s("order_status"), _ts("order_purchase_timestamp", False),
        _ts("order_approved_at"), _ts("order_delivered_carrier_date"), _ts("order_delivered_customer_date"),
        _ts("order_estimated_delivery_date")),
    "topic_order_items": (
        _s("order_id"), _i("order_item_id"), _s("product_id"), _s("seller_id"), _ts("shipping_limit_date", False),
        _f("price"), _f("freight_value")),
    "topic_order_payments": (
        _s("order_id"), _i("payment_sequential"), _s("payment_type"), _i("payment_installments"),
        _f("payment_value")),
    "topic_order_reviews": (
        _s("review_id"), _s("order_id"), _i("review_score"), _s("review_comment_title"),
        _s("review_comment_message"), _ts("review_creation_date", False), _ts("review_answer_timestamp")),
}

TOPICS = tuple(TOPIC_FIELDS)

# Entity written from each topic, in parent-first order.
TOPIC_ENTITY = {
    "topic_orders": "orders",
    "topic_order_items": "order_items",
    "topic_order_payments": "order_payments",
    "topic_order_reviews": "order_reviews",
}

# Primary keys of the operational store.
TOPIC_KEYS = {
    "topic_orders": ("order_id",),
    "topic_order_items": ("order_id", "order_item_id"),
    "topic_order_payments": ("order_id", "payment_sequential"),
    "topic_order_reviews": ("review_id", "order_id"),
}

# Column length limits of the operational store, in characters.
LENGTH_LIMITS = {
    "order_id": 32, "customer_id": 32, "product_id": 32, "seller_id": 32, "review_id": 32,
    "order_status": 20, "payment_type": 20, "review_comment_title": 255,
}

MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("value", T.StringType())])


def text_schema(topic: str) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) for f in TOPIC_FIELDS[topic]])


def is_json_object(value: Column | str = "value") -> Column:
    """True when the text is a complete JSON object (not an array, scalar, truncated text or one with more after it)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.json_object_keys(v).isNotNull() & v.rlike(r"\}\s*$")


def decode(messages: DataFrame, topic: str) -> DataFrame:
    """Messages of ``topic`` with their fields as text (absent fields are null) and an ``_object`` flag."""
    return (messages.where(F.col("topic") == topic)
            .withColumn("_object", is_json_object("value"))
            .withColumn("_f", F.from_json("value", text_schema(topic))))


# --------------------------------------------------------------------------- bronze rule set

def bronze_value(field: Field, text: Column) -> Column:
    """Cast one field for bronze: bronze null spellings are missing; missing or bad gives the default."""
    v = nullify_tokens(text, BRONZE_NULL_TOKENS)
    if field.kind == "str":
        out = v
    elif field.kind == "int":
        out = truncating_int(v)
    elif field.kind == "float":
        out = as_double(v)
    else:
        out = parse_timestamp(v)
    if field.nullable or field.default is None:
        return out.cast(field.spark_type)
    return F.coalesce(out, F.lit(field.default)).cast(field.spark_type)


def bronze_rows(messages: DataFrame, topic: str) -> DataFrame:
    """Typed bronze columns plus source metadata and a rejection reason (null when accepted)."""
    decoded = decode(messages, topic)
    fields = TOPIC_FIELDS[topic]
    typed = [bronze_value(f, F.col("_f")[f.name]).alias(f.name) for f in fields]
    required = [f.name for f in fields if f.kind == "datetime" and not f.nullable]
    out = decoded.select("topic", "partition", "offset", "timestamp", "value", "_object", *typed)
    bad_required = F.lit(False)
    for name in required:
        bad_required = bad_required | F.col(name).isNull()
    reason = (F.when(~F.col("_object"), F.lit("malformed"))
              .when(bad_required, F.lit("unreadable required timestamp")))
    return out.withColumn("_reject", reason).drop("_object")


# --------------------------------------------------------------------------- operational rule set

def operational_fields(messages: DataFrame, topic: str) -> DataFrame:
    """Fields as text after the operational null spellings, plus the ``_object`` flag."""
    decoded = decode(messages, topic)
    cleaned = [nullify_tokens(F.col("_f")[f.name], OPERATIONAL_NULL_TOKENS).alias(f.name)
               for f in TOPIC_FIELDS[topic]]
    return decoded.select("topic", "partition", "offset", "timestamp", "value", "_object", *cleaned)


def breaks_type(kind: str, text: Column) -> Column:
    """True when ``text`` is not null and cannot be read as a field of this kind."""
    if kind == "int":
        unreadable = ~is_plain_integer(text)
    elif kind == "float":
        unreadable = as_double(text).isNull()
    elif kind == "datetime":
        unreadable = parse_timestamp(text).isNull()
    else:
        return F.lit(False)
    return text.isNotNull() & unreadable


def constraint_reasons(topic: str) -> Column:
    """Sorted distinct reasons a cleaned row breaks the operational constraints (empty when none)."""
    fields = TOPIC_FIELDS[topic]
    null_key = F.lit(False)
    for k in TOPIC_KEYS[topic]:
        null_key = null_key | F.col(k).isNull()
    too_long = F.lit(False)
    for f in fields:
        if f.name in LENGTH_LIMITS:
            too_long = too_long | (F.char_length(F.col(f.name)) > LENGTH_LIMITS[f.name])
    bad_type = F.lit(False)
    for f in fields:
        bad_type = bad_type | breaks_type(f.kind, F.col(f.name))
    reasons = F.array_compact(F.array(
        F.when(F.coalesce(bad_type, F.lit(False)), F.lit("bad_type")),
        F.when(F.coalesce(null_key, F.lit(False)), F.lit("null_key")),
        F.when(F.coalesce(too_long, F.lit(False)), F.lit("too_long"))))
    return F.when(~F.col("_object"), F.array(F.lit("malformed"))).otherwise(reasons)


def operational_typed(topic: str) -> list[Column]:
    """Typed operational columns from cleaned text (values already checked by ``constraint_reasons``)."""
    out = []
    for f in TOPIC_FIELDS[topic]:
        c = F.col(f.name)
        if f.kind == "int":
            c = c.try_cast("int")
        elif f.kind == "float":
            c = as_double(c)
        elif f.kind == "datetime":
            c = parse_timestamp(c)
        out.append(c.cast(f.spark_type).alias(f.name))
    return out


def checked_messages(messages: DataFrame, topic: str) -> DataFrame:
    """Operationally cleaned messages of ``topic`` with their reasons, typed columns and source metadata."""
    cleaned = operational_fields(messages, topic).withColumn("reasons", constraint_reasons(topic))
    return cleaned.select("topic", "partition", "offset", "timestamp", "value", "reasons", *operational_typed(topic))


# --------------------------------------------------------------------------- sources

def file_stream(spark: SparkSession, folder: str, glob: str | None = None, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """A message stream from Parquet files appearing in ``folder`` (same columns as a broker record)."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topics=TOPICS, starting_offsets: str = "earliest",
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A message stream from Kafka, shaped like ``file_stream`` (needs the Kafka connector on the classpath)."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics)).option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select("topic", "partition", "offset",
                                F.col("timestamp").cast(T.TimestampNTZType()).alias("timestamp"),
                                F.col("value").cast("string").alias("value"))
