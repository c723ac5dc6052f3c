"""Feature rules on small built inputs, and invariants of the ML jobs."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from emporium.plans import features as f
from emporium.plans import forecasting as fc
from emporium.plans import anomalies as an
from emporium.plans.write_back import ml_write_back
from emporium.session import new_workspace


def _monthly(spark, pairs):
    rows = [(d.strftime("%Y-%m"), d, float(r)) for d, r in pairs]
    return spark.createDataFrame(rows, "month string, month_date date, revenue double")


def test_lags_jump_gaps_and_index_starts_at_three(spark):
    m = _monthly(spark, [(dt.date(2020, 1, 1), 10), (dt.date(2020, 3, 1), 20), (dt.date(2020, 4, 1), 30),
                         (dt.date(2020, 5, 1), 40)])
    rows = f.monthly_features(m).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.time_idx, r.lag_1, r.lag_2, r.lag_3, r.month_num) == (3, 30.0, 20.0, 10.0, 5)


def test_nineteen_rows_split_fifteen_four(spark):
    m = _monthly(spark, [(dt.date(2020 + i // 12, i % 12 + 1, 1), i) for i in range(22)])
    split = f.time_split(f.monthly_features(m)).groupBy("split").count().collect()
    assert {r.split: r["count"] for r in split} == {"train": 15, "test": 4}


def test_recursive_forecast_feeds_predictions_back(spark):
    m = _monthly(spark, [(dt.date(2020, 1, 1), 1), (dt.date(2020, 2, 1), 10), (dt.date(2020, 3, 1), 20),
                         (dt.date(2020, 4, 1), 30)])
    summing = fc.LinearCoefficients(0.0, (0.0, 0.0, 1.0, 1.0, 1.0))
    out = fc.recursive_forecast(f.monthly_features(m), summing, 3).orderBy("horizon_step").collect()
    assert [r.predicted_revenue for r in out] == [60.0, 110.0, 200.0]
    assert [r.forecast_month for r in out] == ["2020-05", "2020-06", "2020-07"]


def test_recursive_forecast_needs_a_row(spark):
    empty = _monthly(spark, [(dt.date(2020, 1, 1), 1)])
    with pytest.raises(ValueError):
        fc.recursive_forecast(f.monthly_features(empty), fc.LinearCoefficients(0.0, (0.0,) * 5))


def test_least_squares_recovers_a_planted_line(spark):
    # A made-up series whose revenue is an exact linear function of the features.
    coef = (5.0, 2.0, 0.5, -0.25, 0.1)
    pairs, revenue = [], [100.0, 120.0, 90.0]
    for i in range(30):
        d = dt.date(2018 + i // 12, i % 12 + 1, 1)
        if i >= 3:
            lags = revenue[-1], revenue[-2], revenue[-3]
            revenue.append(50.0 + coef[0] * i + coef[1] * d.month + coef[2] * lags[0] + coef[3] * lags[1]
                           + coef[4] * lags[2])
        pairs.append((d, revenue[i]))
    feats = f.monthly_features(_monthly(spark, pairs))
    model, preds = fc.fit_and_predict(feats, "linear_regression")
    for r in preds.collect():
        assert math.isclose(r.actual, r.prediction, rel_tol=1e-6)
    metrics = fc.regression_metrics(preds).first()
    assert metrics.rmse < 1e-4 and metrics.n == len(preds.collect())


def test_metrics_long_keeps_null_metrics(spark):
    preds = spark.createDataFrame([("m", 5.0, 4.0), ("m", 5.0, 6.0)],
                                  "model_name string, actual double, prediction double")
    metrics = fc.regression_metrics(preds).first()
    assert metrics.r2 is None and metrics.mae == 1.0 and metrics.rmse == 1.0
    rows = {(r.metric, r.value) for r in fc.metrics_long(fc.regression_metrics(preds)).collect()}
    assert rows == {("mae", 1.0), ("rmse", 1.0), ("r2", None)}


def test_recency_counts_whole_elapsed_days(spark):
    sales = spark.createDataFrame([
        ("o1", "c1", dt.datetime(2020, 1, 2, 1, 0), 10.0), ("o2", "c2", dt.datetime(2020, 1, 1, 23, 0), 5.0)],
        "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz, payment_value double")
    buyers = spark.createDataFrame([("c1", "p1"), ("c2", "p2"), ("c2", "p2")],
                                   "customer_id string, customer_unique_id string")
    got = {r.customer_unique_id: r.recency for r in f.rfm_features(sales, buyers).collect()}
    assert got == {"p1": 1, "p2": 1}


def _daily(spark, values):
    return spark.createDataFrame([(dt.date(2020, 1, 1) + dt.timedelta(days=i), float(v)) for i, v in
                                  enumerate(values)], "date date, revenue double")


def test_zscore_flags_only_drops(spark):
    flat = f.zscore_anomalies(_daily(spark, [5, 5, 5, 5])).collect()
    assert all(r.z_score == 0.0 and r.is_anomaly == 0 for r in flat)
    one = f.zscore_anomalies(_daily(spark, [7])).collect()
    assert one[0].z_score == 0.0 and one[0].is_anomaly == 0
    spike = f.zscore_anomalies(_daily(spark, [10] * 20 + [1000])).collect()
    assert sum(r.is_anomaly for r in spike) == 0
    drop = f.zscore_anomalies(_daily(spark, [100] * 20 + [0])).collect()
    assert sum(r.is_anomaly for r in drop) == 1


def test_isolation_forest_finds_planted_outliers(spark):
    # Made-up daily revenue: a smooth cycle with two far outliers, one in each tail.
    values = [1000 + 50 * math.sin(i / 5) for i in range(300)]
    values[40], values[200] = 10000.0, -5000.0
    days, _, _, cut = an.isolation_forest_days(_daily(spark, values))
    rows = days.orderBy("date").collect()
    flagged = {i for i, r in enumerate(rows) if r.is_anomaly == 1}
    assert {40, 200} <= flagged
    assert len(flagged) <= 7
    assert all(0.0 < r.score < 1.0 for r in rows)


def test_forecast_selection_saves_a_loadable_model(spark, small_dir):
    feats = f.monthly_features_from_tables(f.Tables(spark, small_dir))
    ws = new_workspace(spark, "forecast-test")
    board = fc.forecast_selection(feats, ws).collect()
    assert sorted(r.rank for r in board) == [1, 2, 3] and sum(r.is_best for r in board) == 1
    linear = [r for r in board if r.model_name == "linear_regression"][0]
    expected = fc.regression_metrics(fc.fit_and_predict(feats, "linear_regression")[1]).first()
    assert math.isclose(linear.rmse, expected.rmse, rel_tol=1e-9)
    out = fc.forecast_inference(feats, ws).orderBy("forecast_month").collect()
    assert len(out) == 3 and out[0].best_model_name == [r for r in board if r.is_best][0].model_name


def test_write_back_appends_each_run(spark, tiny_dir):
    root = new_workspace(spark, "results-test")
    first = {r.table_name: r.rows_appended for r in ml_write_back(spark, tiny_dir, root,
                                                                  dt.datetime(2024, 1, 1)).collect()}
    ml_write_back(spark, tiny_dir, root, dt.datetime(2024, 1, 2))
    total = spark.read.parquet(f"{root}/sales_forecast").count()
    assert first["sales_forecast"] == 3 and total == 6


def test_least_squares_equals_an_exact_solve(spark, small_dir):
    import numpy as np
    feats = f.monthly_features_from_tables(f.Tables(spark, small_dir))
    train, test = fc.split_rows(feats)
    tr = train.orderBy("month_date").toPandas()
    te = test.orderBy("month_date").toPandas()
    cols = list(fc.FORECAST_FEATURES)
    x = np.column_stack([np.ones(len(tr)), tr[cols].to_numpy(float)])
    b, *_ = np.linalg.lstsq(x, tr["revenue"].to_numpy(float), rcond=None)
    exact = np.column_stack([np.ones(len(te)), te[cols].to_numpy(float)]) @ b
    got = fc.fit_and_predict(feats, "linear_regression")[1].orderBy("month").toPandas()["prediction"].to_numpy()
    assert np.allclose(got, exact, rtol=1e-9)


def test_state_forecast_equals_pooled_exact_solve(spark, small_dir):
    import numpy as np
    t = f.Tables(spark, small_dir)
    feats = f.state_monthly_features(f.sales_from_tables(t), t.buyers)
    labelled = f.time_split(feats, keys=["customer_state"]).toPandas()
    train = labelled[labelled["split"] == "train"]
    cols = list(fc.FORECAST_FEATURES)
    x = np.column_stack([np.ones(len(train)), train[cols].to_numpy(float)])
    b, *_ = np.linalg.lstsq(x, train["revenue"].to_numpy(float), rcond=None)
    expected = {}
    for state, rows in labelled.groupby("customer_state"):
        last = rows.sort_values("month_date").iloc[-1]
        lags = [last["revenue"], last["lag_1"], last["lag_2"]]
        for h in range(1, 4):
            month = (last["month_date"].month - 1 + h) % 12 + 1
            value = b[0] + b[1] * (last["time_idx"] + h) + b[2] * month + b[3] * lags[0] + b[4] * lags[1] \
                + b[5] * lags[2]
            expected[(state, h)] = value
            lags = [value, lags[0], lags[1]]
    got = {(r.customer_state, r.horizon_step): r.predicted_revenue
           for r in fc.state_revenue_forecast(feats).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert math.isclose(got[k], v, rel_tol=1e-7, abs_tol=1e-6), k


def test_forest_predictions_stay_within_training_revenues(spark, small_dir):
    feats = f.monthly_features_from_tables(f.Tables(spark, small_dir))
    train, _ = fc.split_rows(feats)
    low, high = train.agg({"revenue": "min"}).first()[0], train.agg({"revenue": "max"}).first()[0]
    preds = fc.fit_and_predict(feats, "random_forest")[1].collect()
    assert preds and all(low - 1e-9 <= r.prediction <= high + 1e-9 for r in preds)
    assert {r.model_name for r in preds} == {"random_forest"}


def test_every_tree_draws_its_rows_from_the_whole_table(spark):
    from emporium.operators.isolation_forest import draw_samples
    rows, size = draw_samples(spark.range(20_000).withColumn("x", F.col("id").cast("double")), ["id"], ["x"], 3, 50, seed=1)
    drawn = [r.x for r in rows.collect()]
    assert size == 50 and len(drawn) == 150 and min(drawn) < 2_000 and max(drawn) > 18_000
