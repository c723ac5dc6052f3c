"""Table specs of the marketplace's source data and the readers built on them.

One spec per entity drives reading, coercion, key checks and the sort order of
written files. Source tables are Parquet files named ``<table>.parquet`` in a
folder; streams carry the same entities as flat JSON messages.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    sort_key: tuple[str, ...] = ()
    # Foreign keys: column -> (parent table, parent column).
    parents: dict[str, tuple[str, str]] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


S, I, D, TS, L = T.StringType(), T.IntegerType(), T.DoubleType(), T.TimestampNTZType(), T.LongType()

GEO_POINTS = TableSpec(
    "geo_points",
    _schema(("geolocation_zip_code_prefix", S), ("geolocation_lat", D), ("geolocation_lng", D),
            ("geolocation_city", S), ("geolocation_state", S)),
    sort_key=("geolocation_zip_code_prefix",),
)
BUYERS = TableSpec(
    "buyers",
    _schema(("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
            ("customer_city", S), ("customer_state", S)),
    key=("customer_id",), sort_key=("customer_id",),
)
MERCHANTS = TableSpec(
    "merchants",
    _schema(("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S)),
    key=("seller_id",), sort_key=("seller_id",),
)
CATALOG = TableSpec(
    "catalog",
    _schema(("product_id", S), ("product_category_name", S), ("product_name_lenght", D),
            ("product_description_lenght", D), ("product_photos_qty", D), ("product_weight_g", D),
            ("product_length_cm", D), ("product_height_cm", D), ("product_width_cm", D)),
    key=("product_id",), sort_key=("product_id",),
)
CATEGORY_NAMES = TableSpec(
    "category_names",
    _schema(("product_category_name", S), ("product_category_name_english", S)),
    key=("product_category_name",), sort_key=("product_category_name",),
)
ORDER_HEADERS = TableSpec(
    "order_headers",
    _schema(("order_id", S), ("customer_id", S), ("order_status", S), ("order_purchase_timestamp", TS),
            ("order_approved_at", TS), ("order_delivered_carrier_date", TS),
            ("order_delivered_customer_date", TS), ("order_estimated_delivery_date", TS)),
    key=("order_id",), sort_key=("order_id",),
    parents={"customer_id": ("buyers", "customer_id")},
)
ORDER_LINES = TableSpec(
    "order_lines",
    _schema(("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
            ("shipping_limit_date", TS), ("price", D), ("freight_value", D)),
    key=("order_id", "order_item_id"), sort_key=("order_id", "order_item_id"),
    parents={"order_id": ("order_headers", "order_id"), "product_id": ("catalog", "product_id"),
             "seller_id": ("merchants", "seller_id")},
)
PAYMENTS = TableSpec(
    "payments",
    _schema(("order_id", S), ("payment_sequential", I), ("payment_type", S), ("payment_installments", I),
            ("payment_value", D)),
    key=("order_id", "payment_sequential"), sort_key=("order_id", "payment_sequential"),
    parents={"order_id": ("order_headers", "order_id")},
)
REVIEWS = TableSpec(
    "reviews",
    _schema(("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
            ("review_comment_message", S), ("review_creation_date", TS), ("review_answer_timestamp", TS)),
    key=("review_id", "order_id"), sort_key=("review_id", "order_id"),
    parents={"order_id": ("order_headers", "order_id")},
)
TOPIC_MESSAGES = TableSpec(
    "topic_messages",
    _schema(("topic", S), ("partition", I), ("offset", L), ("timestamp", TS), ("value", S)),
    key=("topic", "partition", "offset"), sort_key=("topic", "partition", "offset"),
)

SPECS: dict[str, TableSpec] = {s.name: s for s in (
    GEO_POINTS, BUYERS, MERCHANTS, CATALOG, CATEGORY_NAMES,
    ORDER_HEADERS, ORDER_LINES, PAYMENTS, REVIEWS, TOPIC_MESSAGES)}

REFERENCE_TABLES = ("geo_points", "buyers", "merchants", "catalog", "category_names")
ORDER_TABLES = ("order_headers", "order_lines", "payments", "reviews")
SOURCE_TABLES = REFERENCE_TABLES + ORDER_TABLES


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one source table under its declared schema (columns by name)."""
    spec = SPECS[name]
    return spark.read.schema(spec.schema).parquet(table_path(base, name))


class Tables:
    """Lazy access to the source tables in one folder: ``Tables(spark, d).order_headers``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SPECS:
            return self[name]
        raise AttributeError(name)
