"""Backtests of forecasts and warnings, and the comparison of two risk runs."""

import datetime as dt

import pytest

from liqscope.operators import backtest, reports

D = dt.date(2026, 4, 30)
OUTCOMES = ("cutoff date, customer_id string, segment string, date date, balance double, last_balance double, naive_balance double, "
            "balance_pred double, balance_lower double, balance_upper double")


def outcome(customer, days, balance, last=10.0, lower=5.0, segment="s"):
    return D, customer, segment, D + dt.timedelta(days=days), balance, last, 12.0, 10.0, lower, 15.0


def test_warned_customer_who_never_overdraws_lowers_precision(spark):
    rows = [outcome("hit", 3, -1.0, lower=-2.0), outcome("hit", 5, -9.0), outcome("false alarm", 3, 4.0, lower=-1.0),
            outcome("missed", 7, -1.0), outcome("calm", 1, 0.0, segment="t"), outcome("below already", 1, -5.0, last=-1.0, lower=-9.0)]
    found = {r.segment: tuple(r)[1:] for r in backtest.warning_accuracy(spark.createDataFrame(rows, OUTCOMES)).collect()}
    assert found == {"s": (3, 2, 2, 1, 0.5, 0.5, 3.0), "t": (1, 0, 0, 0, None, None, None), "*": (4, 2, 2, 1, 0.5, 0.5, 3.0)}


def test_accuracy_counts_the_edges_of_the_band(spark):
    rows = [outcome("a", 1, 5.0), outcome("a", 2, 15.0), outcome("a", 3, 15.1), outcome("a", 4, 10.0)]
    r = backtest.forecast_accuracy(spark.createDataFrame(rows, OUTCOMES)).first()
    assert (r.n, r.coverage_pct, r.beats_naive) == (4, 75.0, False)
    assert r.rmse == pytest.approx(((25 + 25 + 5.1 ** 2) / 4) ** 0.5) and r.naive_rmse == pytest.approx(((49 + 9 + 3.1 ** 2 + 4) / 4) ** 0.5)


def test_changes_between_runs_have_a_direction(spark):
    state = lambda rows: spark.createDataFrame(rows, "customer_id string, segment string, tier string, warned boolean")
    before = state([("a", "s", "Low", False), ("b", "s", "High", False), ("c", "s", "Low", True), ("d", None, "Low", False), ("e", "s", "Low", False)])
    after = state([("a", "s", "High", False), ("b", "s", "Medium", True), ("c", "s", "Low", False), ("d", None, "Low", True), ("e", "s", "Low", False)])
    assert {r.customer_id: r.change for r in reports.risk_watch_changes(before, after).collect()} == {
        "a": "worse", "b": "better", "c": "better", "d": "worse"}
