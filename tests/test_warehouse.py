"""Silver, gold and dashboard jobs against their reference SQL, on regular and odd tables."""

from __future__ import annotations

import pytest
from compare import assert_matches_sql, duck
from conftest import data_dir

from emporium.plans import dashboards as d
from emporium.plans import warehouse as w

CASES = [
    ("zip_points", w.zip_points_job, w.ZIP_POINTS_SQL),
    ("silver_customers", w.silver_customers_job, w.SILVER_CUSTOMERS_SQL),
    ("silver_sellers", w.silver_sellers_job, w.SILVER_SELLERS_SQL),
    ("silver_products", w.silver_products_job, w.SILVER_PRODUCTS_SQL),
    ("silver_reviews", w.silver_reviews_job, w.SILVER_REVIEWS_SQL),
    ("payment_rollup", w.payment_rollup_job, w.PAYMENT_ROLLUP_SQL),
    ("review_rollup", w.review_rollup_job, w.REVIEW_ROLLUP_SQL),
    ("star_lookup", w.star_lookup_job, w.STAR_LOOKUP_SQL),
    ("gold_checks", w.gold_checks_job, w.GOLD_CHECKS_SQL),
    ("kpi_summary", d.kpi_summary_job, d.KPI_SUMMARY_SQL),
    ("monthly_trend", d.monthly_trend_job, d.MONTHLY_TREND_SQL),
    ("mom_growth", d.mom_growth_job, d.MOM_GROWTH_SQL),
    ("yoy_growth", d.yoy_growth_job, d.YOY_GROWTH_SQL),
    ("revenue_by_state", d.revenue_by_state_job, d.REVENUE_BY_STATE_SQL),
    ("top_categories", d.top_categories_job, d.TOP_CATEGORIES_SQL),
    ("category_monthly_revenue", d.category_monthly_revenue_job, d.CATEGORY_MONTHLY_REVENUE_SQL),
    ("payment_mix", d.payment_mix_job, d.PAYMENT_MIX_SQL),
    ("service_kpis", d.service_kpis_job, d.SERVICE_KPIS_SQL),
    ("weekday_behavior", d.weekday_behavior_job, d.WEEKDAY_BEHAVIOR_SQL),
    ("seller_scorecard", d.seller_scorecard_job, d.SELLER_SCORECARD_SQL),
    ("delivery_performance", d.delivery_performance_job, d.DELIVERY_PERFORMANCE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, job, sql):
    src = data_dir(folder)
    assert_matches_sql(job(spark, src), duck(src), sql, f"{name}@{folder}")


def test_fact_matches_sql(spark, odd_dir):
    t = w.Tables(spark, odd_dir)
    assert_matches_sql(w.fact_from_tables(t), duck(odd_dir), w.FACT_ORDER_ITEMS_SQL, "fact")


def test_calendar_defaults(spark):
    cal = w.dim_date(spark).orderBy("date_key").collect()
    assert len(cal) == 3650
    first, last = cal[0], cal[-1]
    assert first.date_key == 20160101 and first.day_name == "Friday" and first.day_of_week == 5
    assert first.week_of_year == 53 and first.month_name == "January" and first.is_weekend == 0
    assert last.date_key == 20251228
