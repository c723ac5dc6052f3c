"""Publish the warehouse and every sales dashboard, so that opening one only reads a small table.

The dashboards are built from the published tables alone and written to a folder of their own. One small file
names the current folder and is replaced once all ten are there, so readers see the dashboards of one refresh
together, in any session, until the next refresh is complete.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.plans import dashboards as d
from emporium.plans.bulk import read_fact, warehouse_refresh
from emporium.plans.gold import order_summary
from emporium.session import new_workspace, run_side_by_side
from emporium.sources.sinks import POINTER_FILE, read_published, read_text, write_text_atomically, written_once
from emporium.sources.tables import SOURCE_TABLES, Tables


def build_dashboards(fact: DataFrame, customers: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """The ten dashboard tables over the published fact, customers and products."""
    orders = written_once(order_summary(fact), "order-summary")
    trend = d.monthly_trend(orders)
    return {
        "kpi_summary": d.kpi_summary(orders),
        "monthly_trend": trend,
        "mom_growth": d.mom_growth(trend),
        "yoy_growth": d.yoy_growth(trend),
        "revenue_by_state": d.revenue_by_state(orders, customers),
        "top_categories": d.top_categories(fact, products),
        "category_monthly_revenue": d.category_monthly_revenue(fact, products),
        "payment_mix": d.payment_mix(orders),
        "service_kpis": d.service_kpis(orders),
        "weekday_behavior": d.weekday_behavior(orders),
    }


def read_dashboard(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One dashboard of the last complete refresh."""
    return spark.read.parquet(f"{read_text(spark, f'{root}/dashboards/{POINTER_FILE}')}/{name}")


def dashboard_refresh(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Publish the warehouse, then all dashboards together; the rows and the revenue of each, read back."""
    warehouse_refresh(spark, tables, f"{root}/silver", f"{root}/gold")
    built = build_dashboards(read_fact(spark, f"{root}/gold"), read_published(spark, f"{root}/silver/silver_customers"),
                             read_published(spark, f"{root}/silver/silver_products"))
    folder = f"{root}/dashboards/{uuid.uuid4().hex}"
    run_side_by_side([lambda name=name, df=df: df.coalesce(1).write.parquet(f"{folder}/{name}") for name, df in built.items()])
    write_text_atomically(spark, f"{root}/dashboards/{POINTER_FILE}", folder)

    def summary(name: str) -> tuple[str, int, float | None]:
        table = read_dashboard(spark, root, name)
        revenue = F.sum("revenue") if "revenue" in table.columns else F.lit(None).cast("double")
        return name, *table.agg(F.count("*"), revenue).first()

    return spark.createDataFrame(run_side_by_side([lambda name=name: summary(name) for name in built]),
                                 "table_name string, rows_written long, revenue double")


def dashboard_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = Tables(spark, source_dir)
    return dashboard_refresh(spark, {name: tables[name] for name in SOURCE_TABLES}, new_workspace(spark, "published"))


_WITH_REVENUE = (
    ("kpi_summary", d.KPI_SUMMARY_SQL), ("monthly_trend", d.MONTHLY_TREND_SQL), ("mom_growth", d.MOM_GROWTH_SQL),
    ("yoy_growth", d.YOY_GROWTH_SQL), ("revenue_by_state", d.REVENUE_BY_STATE_SQL), ("top_categories", d.TOP_CATEGORIES_SQL),
    ("category_monthly_revenue", d.CATEGORY_MONTHLY_REVENUE_SQL))
_WITHOUT_REVENUE = (
    ("payment_mix", d.PAYMENT_MIX_SQL), ("service_kpis", d.SERVICE_KPIS_SQL), ("weekday_behavior", d.WEEKDAY_BEHAVIOR_SQL))
DASHBOARD_REFRESH_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{name}' AS table_name, count(*) AS rows_written, sum(revenue) AS revenue FROM ({sql})" for name, sql in _WITH_REVENUE]
    + [f"SELECT '{name}', count(*), CAST(NULL AS DOUBLE) FROM ({sql})" for name, sql in _WITHOUT_REVENUE])
