"""A lookup is broadcast only while it is small."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from emporium.operators.rows import lookup_join
from emporium.session import session_settings


@pytest.mark.parametrize("rows, broadcast", [(1000, True), (300_000, False)])
def test_only_small_lookups_are_broadcast(spark, capsys, rows, broadcast):
    keys = spark.range(rows).select(F.sha2(F.col("id").cast("string"), 256).alias("key"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = lookup_join(keys, keys, ["key"], "left_semi")
        joined.explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == broadcast
        assert joined.count() == rows
