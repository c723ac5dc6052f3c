"""Published dashboards and typed CSV loads."""

from __future__ import annotations

import pytest
from compare import assert_matches_sql, duck
from pyspark.errors import AnalysisException

from emporium.plans import dashboards, publishing
from emporium.session import new_workspace
from emporium.sources.csv import load_csv_typed
from emporium.sources.tables import SOURCE_TABLES, SPECS, Tables


def test_dashboards_are_published_together_and_read_by_a_new_session(spark, odd_dir):
    tables, root, con = Tables(spark, odd_dir), new_workspace(spark, "dashboards"), duck(odd_dir)
    report = publishing.dashboard_refresh(spark, {name: tables[name] for name in SOURCE_TABLES}, root)
    assert_matches_sql(report, con, publishing.DASHBOARD_REFRESH_SQL)
    later = spark.newSession()
    assert_matches_sql(publishing.read_dashboard(later, root, "category_monthly_revenue"), con, dashboards.CATEGORY_MONTHLY_REVENUE_SQL)
    plan = publishing.read_dashboard(later, root, "monthly_trend")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan


def test_typed_load_reports_unreadable_fields(spark, tmp_path):
    # Made-up payments: a bad number, an empty field, a quoted line break.
    (tmp_path / "in.csv").write_text('order_id,payment_sequential,payment_type,payment_installments,payment_value\n'
                                     '001,1,"a\nb ",x,1.5\n002,2,,,\n')
    report = load_csv_typed(spark, str(tmp_path / "in.csv"), SPECS["payments"].schema, str(tmp_path / "out"))
    assert report == [("order_id", 2, 0, 6), ("payment_sequential", 2, 0, None), ("payment_type", 1, 0, 4),
                      ("payment_installments", 0, 1, None), ("payment_value", 1, 0, None)]
    assert {tuple(row) for row in spark.read.parquet(str(tmp_path / "out")).collect()} == {("001", 1, "a\nb ", None, 1.5), ("002", 2, None, None, None)}
    with pytest.raises(AnalysisException):
        load_csv_typed(spark, str(tmp_path / "absent.csv"), SPECS["payments"].schema, str(tmp_path / "none"))
