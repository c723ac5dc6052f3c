"""Streaming jobs: stream equals batch, every message accounted for once, retries and replays."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F
from emporium.plans.warehouse import FACT_ORDER_ITEMS_SQL, build_fact
from emporium.sources.messages import MESSAGE_SCHEMA, TOPICS
from emporium.sources.tables import Tables


def _batch(spark, rows, start_offset=0):
    base = dt.datetime(2022, 1, 1)
    data = [(t, 0, start_offset + i, base + dt.timedelta(seconds=start_offset + i), v)
            for i, (t, v) in enumerate(rows)]
    return spark.createDataFrame(data, MESSAGE_SCHEMA)


def _order(oid):
    return ("topic_orders", '{"order_id": "%s", "customer_id": "c", "order_status": "delivered", '
                            '"order_purchase_timestamp": "2021-01-01 10:00:00"}' % oid)


def _item(oid, n=1):
    return ("topic_order_items", '{"order_id": "%s", "order_item_id": "%d", "product_id": "p", "seller_id": "s", '
                                 '"shipping_limit_date": "2021-01-02 10:00:00", "price": "1.5", '
                                 '"freight_value": "0.5"}' % (oid, n))


def test_items_that_differ_under_one_key_all_reach_gold(spark, tiny_dir):
    t = Tables(spark, tiny_dir)
    item = t.order_lines.join(t.order_headers, "order_id", "left_semi").limit(1)
    items = item.union(item).union(item.withColumn("price", F.col("price") + 1))
    assert build_fact(t.order_headers, items, t.payments, t.reviews, keyed=False).count() == 2


def _python_outcomes(messages):
    """The store's rules applied message by message in plain Python, for comparison."""
    import json
    import re
    from datetime import datetime

    from emporium.functions.cleaning import OPERATIONAL_NULL_TOKENS
    from emporium.sources.messages import LENGTH_LIMITS, TOPIC_FIELDS, TOPIC_KEYS

    def readable_ts(v):
        for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d"):
            try:
                datetime.strptime(v, fmt)
                return True
            except ValueError:
                pass
        return False

    def readable_float(v):
        try:
            float(v)
            return True
        except ValueError:
            return False

    def check(topic, value):
        try:
            rec = json.loads(value)
        except ValueError:
            return None, ["malformed"]
        if not isinstance(rec, dict):
            return None, ["malformed"]
        clean = {}
        for f in TOPIC_FIELDS[topic]:
            v = rec.get(f.name)
            clean[f.name] = None if v is None or v in OPERATIONAL_NULL_TOKENS else str(v)
        reasons = set()
        if any(clean[k] is None for k in TOPIC_KEYS[topic]):
            reasons.add("null_key")
        if any(clean.get(k) is not None and len(clean[k]) > n for k, n in LENGTH_LIMITS.items() if k in clean):
            reasons.add("too_long")
        for f in TOPIC_FIELDS[topic]:
            v = clean[f.name]
            if v is None:
                continue
            if f.kind == "int" and not (re.fullmatch(r"[+-]?[0-9]+", v) and -2**31 <= int(v) < 2**31):
                reasons.add("bad_type")
            if f.kind == "float" and not readable_float(v):
                reasons.add("bad_type")
            if f.kind == "datetime" and not readable_ts(v):
                reasons.add("bad_type")
        return clean, sorted(reasons)

    out, valid = {}, []
    for m in messages:
        clean, reasons = check(m.topic, m.value)
        ident = (m.topic, m.partition, m.offset)
        if reasons:
            out[ident] = "rejected"
        else:
            valid.append((m.timestamp, m.partition, m.offset, m.topic, clean))
    valid.sort(key=lambda r: (r[0], r[1], r[2]))
    stored_orders, seen = set(), set()
    for ts, part, off, topic, clean in valid:
        if topic == "topic_orders":
            k = clean["order_id"]
            out[(topic, part, off)] = "duplicate" if k in stored_orders else "stored"
            stored_orders.add(k)
    for ts, part, off, topic, clean in valid:
        if topic == "topic_orders":
            continue
        key = (topic,) + tuple(clean[k] for k in TOPIC_KEYS[topic])
        if clean["order_id"] not in stored_orders:
            out[(topic, part, off)] = "dead"
        else:
            out[(topic, part, off)] = "duplicate" if key in seen else "stored"
            seen.add(key)
    return out
