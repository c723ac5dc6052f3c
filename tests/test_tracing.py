"""Drift of message fields, lineage of gold items, the city dimension, and removal of old table versions."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from emporium.plans import lineage, places
from emporium.session import new_workspace
from emporium.sources.retention import Retention, held_version
from emporium.sources.sinks import path_exists, read_published


def test_city_spellings_merge_within_a_state(spark):
    points = spark.createDataFrame(
        [("1", 0.0, 0.0, c, s) for c, s in [("São Paulo", "SP"), ("sao  paulo / sp", "SP"), ("SAO PAULO", "SP"), ("sao paulo", "SP"),
                                            ("São Paulo ", "SP"), ("sao paulo", None), (None, "SP"), (" / sp", "SP")]],
        "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double, geolocation_city string, geolocation_state string")
    buyers = spark.createDataFrame([("c1", "SÃO PAULO", "SP"), ("c1", "SÃO PAULO", "SP"), ("c2", "Iguaçu", "SP")],
                                   "customer_id string, customer_city string, customer_state string")
    sellers = spark.createDataFrame([("s1", "iguacu", "SP")], "seller_id string, seller_city string, seller_state string")
    rows = {(r.state, r.city): (r.spellings, r.points, r.customers, r.sellers)
            for r in places.city_dimension(points, buyers, sellers).collect()}
    # "SÃO PAULO" and "sao paulo" have two rows each; the smaller name by code point wins.
    assert rows == {("SP", "SÃO PAULO"): (6, 5, 1, 0), (None, "sao paulo"): (1, 1, 0, 0), ("SP", "Iguaçu"): (2, 0, 1, 1)}


def test_old_versions_go_unless_they_are_read(spark):
    root = new_workspace(spark, "versions") + "/numbers"
    retention = Retention(spark, keep=1)

    def publish(n: int) -> str:
        return retention.publish(spark.range(n), root)

    first = publish(1)
    with held_version(spark, root) as table:
        second, third = publish(2), publish(3)
        assert retention.clean() == [second] and path_exists(spark, first)
        assert table.count() == 1
    assert retention.clean() == [first] and retention.clean() == []
    assert read_published(spark, root).count() == 3 and path_exists(spark, third)


def test_versions_of_others_stay(spark):
    root = new_workspace(spark, "versions") + "/numbers"
    theirs = Retention(spark).publish(spark.range(1), root)
    mine = Retention(spark, keep=1)
    for n in (2, 3):
        mine.publish(spark.range(n), root)
    mine.clean()
    assert path_exists(spark, theirs)
    with pytest.raises(ValueError):
        Retention(spark, keep=0)
