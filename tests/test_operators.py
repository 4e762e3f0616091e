"""Operator behaviour on small hand-built frames, including edge rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from liqscope.functions.columns import risk_tier, risk_tier_closed
from liqscope.operators import anomalies, forecast, profiles, quantiles, stress
from liqscope.operators.reports import classification_report

D0 = dt.date(2026, 3, 2)


def pop_frame(spark, balances, customer="C1", segment="s"):
    rows = [(customer, D0 + dt.timedelta(days=i), segment, float(b), 50.0, 10.0, 1.0) for i, b in enumerate(balances)]
    return spark.createDataFrame(rows, "customer_id string, date date, segment string, balance double, fhs double, "
                                       "liquidity_runway double, spend_velocity_ratio double")


def test_tier_edges(spark):
    df = spark.createDataFrame([(34.9,), (35.0,), (59.9,), (60.0,), (None,)], "x double")
    got = [r[0] for r in df.select(risk_tier(F.col("x"))).collect()]
    assert got == ["High", "Medium", "Medium", "Low", "Medium"]
    df2 = spark.createDataFrame([(30.0,), (30.1,), (70.0,), (70.1,)], "x double")
    assert [r[0] for r in df2.select(risk_tier_closed(F.col("x"))).collect()] == ["High", "Medium", "Medium", "Low"]


def test_features_shuffled_rows(spark):
    pop = pop_frame(spark, [10, 20, 30]).orderBy(F.rand(7))
    r = profiles.customer_features(pop).first()
    assert (r.bal_mean, r.bal_std, r.bal_trend, r.bal_cv, r.bal_last) == pytest.approx((20, 10, 10, 0.5, 30))


def test_features_one_row_and_zero_mean(spark):
    one = profiles.customer_features(pop_frame(spark, [5])).first()
    assert (one.bal_std, one.bal_trend, one.bal_cv) == (0.0, 0.0, 0.0)
    zero = profiles.customer_features(pop_frame(spark, [-5, 5])).first()
    assert zero.bal_cv == 0.0


def test_zscore_dip_spike_flat(spark):
    dip = anomalies.zscore_anomalies(pop_frame(spark, [100] * 9 + [0])).collect()
    assert len(dip) == 1 and dip[0].anomaly_severity == "CRITICAL_EWS"
    assert dip[0].yhat == pytest.approx(90) and dip[0].yhat_lower == pytest.approx(90 - 1.28 * 31.6227766, rel=1e-6)
    assert anomalies.zscore_anomalies(pop_frame(spark, [7] * 10)).count() == 0
    mild = anomalies.zscore_anomalies(pop_frame(spark, [100, 100, 100, 100, 200])).collect()
    assert [r.anomaly_severity for r in mild] == ["HIGH_VARIANCE"]


def test_console_breach_and_unknown_segment(spark):
    anoms = anomalies.zscore_anomalies(pop_frame(spark, [100] * 9 + [0], segment="not_in_dim"))
    dim = spark.createDataFrame([("s", 0, "Label", "Offer", "Act")],
                                "segment string, position int, label string, opportunity string, action string")
    row = anomalies.ews_console(anoms, dim).first()
    assert row.breach == 50.0 and row.action == "Monitor" and row.segment_label == "not_in_dim"
    spike = anomalies.ews_console(anomalies.zscore_anomalies(pop_frame(spark, [100] * 9 + [200])), dim).first()
    assert spike.breach == 0.0


def test_exact_line_forecast(spark):
    rows = [("s", D0 + dt.timedelta(days=i), 5.0 + 2 * i) for i in range(14)]
    series = spark.createDataFrame(rows, "segment string, date date, y double")
    out = forecast.linear_trend_forecast(series, ["segment"], "y").orderBy("date").collect()
    assert len(out) == 30 and out[0].balance_pred == pytest.approx(33.0)
    assert out[0].balance_upper - out[0].balance_lower == pytest.approx(0.0, abs=1e-9)
    assert [r.forecast_week for r in out][:8] == [1] * 7 + [2] and out[-1].forecast_week == 5
    short = spark.createDataFrame(rows[:13], "segment string, date date, y double")
    assert forecast.linear_trend_forecast(short, ["segment"], "y").count() == 0


def test_exact_percentiles_match_interpolation(spark):
    import numpy as np
    rng = np.random.default_rng(3)
    vals = [float(v) for v in rng.integers(0, 50, 1001)] + [None, None]
    groups = ["a" if i % 3 else None for i in range(len(vals))]
    df = spark.createDataFrame(list(zip(groups, vals)), "g string, v double")
    got = {r.g: r for r in quantiles.exact_percentiles(df, ["g"], "v", {"q1": 0.25, "med": 0.5}, steps=1).collect()}
    for g in ("a", None):
        xs = np.array([v for gg, v in zip(groups, vals) if gg == g and v is not None])
        assert got[g].q1 == pytest.approx(np.quantile(xs, 0.25))
        assert got[g].med == pytest.approx(np.quantile(xs, 0.5))
        assert got[g].n == xs.size


def test_average_ranks_ties(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (2.0,), (3.0,)], "x double")
    ranks = {r.x: r.rank for r in quantiles.average_ranks(df, [], "x", steps=1).collect()}
    assert ranks == {1.0: 1.0, 2.0: 2.5, 3.0: 4.0}


def test_classification_report_unpredicted_class(spark):
    pairs = spark.createDataFrame([("High", "Low"), ("Low", "Low"), ("Medium", "Low")], "actual string, predicted string")
    rep = {r["class"]: r for r in classification_report(pairs).collect()}
    assert rep["High"].precision == 0.0 and rep["Low"].precision == pytest.approx(1 / 3)
    assert rep["accuracy"].f1 == pytest.approx(1 / 3)


def test_stress_breach_edge(spark):
    fc = spark.createDataFrame([("C1", D0, 500.0)], "customer_id string, date date, balance_stressed double")
    sc = spark.createDataFrame([(1, 500.0, 0.1), (2, 600.0, 0.1)], "scenario_id int, spend_amount double, shock double")
    got = {r.scenario_id: r.breach for r in stress.stress_breach(fc, sc).collect()}
    assert got == {1: False, 2: True}
