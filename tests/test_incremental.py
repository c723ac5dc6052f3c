"""Loads that change only what they touch: the fact equals a full rebuild, and repeated loads change nothing."""

from __future__ import annotations

import pytest
from compare import assert_matches_sql, assert_rows_equal, duck, rows_of_spark

from emporium.plans import incremental
from emporium.plans.warehouse import FACT_COLUMNS, fact_from_tables
from emporium.session import new_workspace
from emporium.sources.tables import ORDER_TABLES, Tables


@pytest.fixture
def first_months(tmp_path, odd_dir) -> str:
    """The order tables with the orders of five months only; later reviews and unknown orders stay in."""
    for name in ORDER_TABLES:
        early = "WHERE order_purchase_timestamp < '2019-06-01'" if name == "order_headers" else ""
        duck(odd_dir).execute(f"COPY (SELECT * FROM {name} {early}) TO '{tmp_path}/{name}.parquet'")
    return str(tmp_path)


def test_loads_match_sql(spark, first_months):
    assert_matches_sql(incremental.incremental_refresh_job(spark, first_months), duck(first_months), incremental.INCREMENTAL_REFRESH_SQL)


def test_untouched_months_stay_and_the_fact_ends_complete(spark, first_months):
    tables, root = Tables(spark, first_months), new_workspace(spark, "loads")
    arrived = incremental.land_monthly({name: tables[name] for name in ORDER_TABLES}, f"{root}/landing")
    loads = incremental.loads_of(arrived)
    for load in loads[:3]:
        incremental.apply_load(arrived, f"{root}/fact", load)
    before = incremental.read_state(spark, f"{root}/fact")
    assert incremental.apply_load(arrived, f"{root}/fact", loads[2])["fact_rows_written"] == 0
    assert incremental.read_state(spark, f"{root}/fact") == before
    for load in loads[3:]:
        incremental.apply_load(arrived, f"{root}/fact", load)
    after = incremental.read_state(spark, f"{root}/fact")
    assert str(loads[0]) in before["months"] and before["months"][str(loads[0])] == after["months"][str(loads[0])]
    assert_rows_equal(rows_of_spark(incremental.read_months(spark, after), FACT_COLUMNS), rows_of_spark(fact_from_tables(tables), FACT_COLUMNS))


def test_loads_broadcast_only_small_tables_and_leave_the_setting(spark, first_months, monkeypatch):
    key, seen = "spark.sql.autoBroadcastJoinThreshold", []
    before = spark.conf.get(key)
    monkeypatch.setattr(incremental, "land_monthly", lambda tables, root: seen.append(spark.conf.get(key)) or {})
    monkeypatch.setattr(incremental, "loads_of", lambda arrived: [])
    assert incremental.incremental_refresh(spark, {}, "unused").count() == 0
    assert seen == ["1m"] and spark.conf.get(key) == before
