"""Message cleaning, integrity, coercion and extract jobs against reference SQL and small fixtures."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import duck

from emporium.functions import cleaning as c
from emporium.plans import extract, integrity
from emporium.sources.messages import MESSAGE_SCHEMA


def _messages(spark, rows):
    ts = dt.datetime(2022, 1, 1)
    return spark.createDataFrame([(t, 0, i, ts, v) for i, (t, v) in enumerate(rows)], MESSAGE_SCHEMA)


def test_null_tokens_are_whole_value_and_case_sensitive(spark):
    df = spark.createDataFrame([(v,) for v in ["null", "nan", "Null", " nan", "nan ", "", "NULL", "x"]], "v string")
    out = [r[0] for r in df.select(c.nullify_tokens("v")).collect()]
    assert out == [None, None, "Null", " nan", "nan ", None, None, "x"]
    bronze = [r[0] for r in df.select(c.nullify_tokens("v", c.BRONZE_NULL_TOKENS)).collect()]
    assert bronze == ["null", None, "Null", " nan", "nan ", None, "NULL", "x"]


def test_timestamp_layouts(spark):
    vals = ["2020-03-04 05:06:07", "2020-03-04T05:06:07", "2020-03-04", "04/03/2020", "2020-03-04 05:06:07.25",
            "soon", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    out = [r[0] for r in df.select(c.parse_timestamp("v")).collect()]
    assert out[:3] == [dt.datetime(2020, 3, 4, 5, 6, 7), dt.datetime(2020, 3, 4, 5, 6, 7), dt.datetime(2020, 3, 4)]
    assert out[3:] == [None, None, None, None]


def test_coercion_by_name_rules():
    assert c.name_kind("order_item_id") == "text"
    assert c.name_kind("order_approved_at") == "date"
    assert c.name_kind("review_creation_date") == "date"
    assert c.name_kind("product_name_length") == "numeric"
    assert c.name_kind("customer_zip_code_prefix") == "text"
    assert c.name_kind("payment_installments") == "numeric"


def test_incremental_mark_modes(spark):
    t0 = dt.datetime(2021, 6, 30, 12, 0, 0)
    orders = spark.createDataFrame([("1", t0), ("9", t0), ("5", t0 + dt.timedelta(seconds=1))],
                                   "order_id string, order_purchase_timestamp timestamp_ntz")
    composite = {r.order_id for r in extract.after_mark(orders, t0, "8").collect()}
    stamp_only = {r.order_id for r in extract.after_mark(orders, t0, None).collect()}
    everything = {r.order_id for r in extract.after_mark(orders, None, None).collect()}
    assert composite == {"9", "5"} and stamp_only == {"5"} and everything == {"1", "9", "5"}


def test_batches_are_full_and_chronological(spark, small_dir):
    rows = extract.order_batches_job(spark, small_dir).orderBy("order_purchase_timestamp", "order_id").collect()
    sizes = {}
    for r in rows:
        sizes[r.batch_no] = sizes.get(r.batch_no, 0) + 1
    last = max(sizes)
    assert all(n == 100 for b, n in sizes.items() if b != last) and sizes[last] <= 100
    assert [r.batch_no for r in rows] == sorted(r.batch_no for r in rows)


def test_encoded_messages_round_trip(spark, small_dir):
    import json
    out = extract.encode_messages(extract.Tables(spark, small_dir)).collect()
    con = duck(small_dir)
    n_orders = con.execute("SELECT count(*) FROM (SELECT DISTINCT * FROM order_headers)").fetchone()[0]
    n_items = con.execute("SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines) WHERE order_id IN "
                      "(SELECT order_id FROM order_headers)").fetchone()[0]
    by_topic = {}
    for r in out:
        by_topic.setdefault(r.topic, []).append(json.loads(r.value))
    assert len(by_topic["topic_orders"]) == n_orders and len(by_topic["topic_order_items"]) == n_items
    sample = by_topic["topic_orders"][0]
    assert all(isinstance(v, str) for v in sample.values())
    assert len(sample["order_purchase_timestamp"]) == 19


def test_typed_csv_load_nulls_bad_values(spark, tmp_path):
    from emporium.sources.csv import read_csv_typed
    from emporium.sources.tables import SPECS
    # A made-up payments file with one unreadable number and one unreadable timestamp column absent.
    path = tmp_path / "payments.csv"
    path.write_text("order_id,payment_sequential,payment_type,payment_installments,payment_value\r\n"
                    "a,1,credit_card,3,10.5\r\nb,x,boleto,1,abc\r\n", encoding="utf-8")
    rows = read_csv_typed(spark, str(path), SPECS["payments"].schema).orderBy("order_id").collect()
    assert rows[0].payment_sequential == 1 and rows[0].payment_value == 10.5
    assert rows[1].payment_sequential is None and rows[1].payment_value is None and rows[1].payment_type == "boleto"


def test_message_number_text(spark):
    from emporium.plans.extract import _double_text
    df = spark.createDataFrame([(58.9,), (0.0,), (12345678.5,), (0.00012,), (100.0,)], "x double")
    assert [r[0] for r in df.select(_double_text(df.x)).collect()] == ["58.9", "0.0", "12345678.5", "0.00012", "100.0"]


def test_encoded_values_equal_python_text(spark, small_dir):
    import json
    from emporium.sources.tables import SPECS

    def text(v):
        if v is None:
            return "nan"
        if isinstance(v, float):
            return repr(v)
        if isinstance(v, dt.datetime):
            return v.strftime("%Y-%m-%d %H:%M:%S")
        return str(v)

    t = extract.Tables(spark, small_dir)
    got = {}
    for r in extract.encode_messages(t).collect():
        obj = json.loads(r.value)
        got.setdefault(r.topic, set()).add(tuple(sorted(obj.items())))
    known = {r.order_id for r in t.order_headers.select("order_id").collect()}
    for table, topic in extract.TABLE_TOPICS.items():
        cols = SPECS[table].columns
        expected = {tuple(sorted((c, text(row[c])) for c in cols))
                    for row in t[table].collect() if row.order_id in known}
        assert got[topic] == expected, topic


def test_pointer_swap_replaces_the_version_atomically(spark):
    from emporium.session import new_workspace
    from emporium.sources.sinks import publish_version, read_published
    root = f"{new_workspace(spark, 'versions')}/table"
    first = publish_version(spark.range(3), root)
    second = publish_version(spark.range(5), root)
    assert first != second and read_published(spark, root).count() == 5
    assert spark.read.parquet(first).count() == 3
