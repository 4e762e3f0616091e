"""Paydays, overdrafts and income shocks on small feeds."""

import datetime as dt

from liqscope.operators import cashflow
from liqscope.operators.panel import daily_panel
from tests.bank import accounts, at, txns


def day(n):
    return at(n).date()


def test_gap_between_paydays(spark):
    feed = txns(spark, [(1, "A", 5, 100_00, "PAYROLL "), (2, "A", 5, 50_00, "\tpayroll"), (3, "A", 9, -200_00, None),
                        (4, "A", 12, 60_00, None), (5, "A", 20, 300_00, "payroll"), (6, "A", 30, -9, "payroll"), (7, "B", 5, 10_00, "payroll")])
    panel = daily_panel(feed, accounts(spark, {"A": 0, "B": 0}))
    assert [tuple(r) for r in cashflow.payday_gaps(panel, feed).collect()] == [
        ("A", day(20), "s", day(5), -50.0, day(9), 3, True)]


def test_overdraft_episodes_name_their_cause(spark):
    feed = txns(spark, [(1, "A", 3, -100, "atm"), (2, "A", 3, -300, " ATM"), (3, "A", 3, -300, "fee"), (4, "A", 6, 400, None),
                        (5, "A", 89, -1, None)])
    panel = daily_panel(feed, accounts(spark, {"A": 300, "B": -5}))
    rows = {(r.customer_id, r.start_date): tuple(r)[2:] for r in cashflow.overdraft_episodes(panel, feed).collect()}
    assert rows == {("A", day(3)): (day(5), "s", 3, -4.0, False, 2, 3.0, "atm"),
                    ("A", day(89)): (day(89), "s", 1, -0.01, True, 5, 0.01, None),
                    ("B", day(0)): (day(89), "s", 90, -0.05, True, None, None, None)}


def test_shock_hits_only_those_it_tips_over(spark):
    feed = txns(spark, [(1, "A", 70, 1000_00, None), (2, "A", 80, -1000_00, None), (3, "B", 80, -10_00, None)])
    panel = daily_panel(feed, accounts(spark, {"A": 50_00, "B": 15_00}))
    shocks = spark.createDataFrame([(1, "none", "s", 0.0, 0.0), (2, "cut", "s", 0.1, 0.0), (3, "cut", "nobody", 0.1, 0.0)],
                                   "shock_id long, scenario string, segment string, income_cut double, spend_rise double")
    rows = {r.shock_id: tuple(r)[3:] for r in cashflow.income_shock_stress(panel, shocks).collect()}
    assert rows == {1: (2, 1, 0, 5.0), 2: (2, 2, 1, 55.0), 3: (0, 0, 0, 0.0)}


def test_pay_recurs_monthly_and_later_transactions_change_nothing(spark):
    # A is paid 310 on 12 March and 11 April and spends 10 a day; nothing ever happens on B.
    known = [(1, "A", 10, 310_00, "Payroll"), (2, "A", 40, 310_00, "payroll")] + [(100 + n, "A", n, -10_00, "atm") for n in range(60)]
    later = [(3, "A", 62, 900_00, "payroll"), (4, "B", 61, -50_00, None)]
    opened, origin = accounts(spark, {"A": 100_00, "B": 7_00}), day(59)

    def made(rows):
        feed = txns(spark, rows)
        return cashflow.payday_forecast(daily_panel(feed, opened), feed, [origin, day(89)])

    both = made(known + later)
    first = {(r.customer_id, (r.date - origin).days): r for r in both.where(both.origin == origin).collect()}
    assert both.count() == 2 * 2 * 30 and len(first) == 60
    at_origin = 100 + 620 - 600
    for ahead in range(1, 31):
        row, date = first["A", ahead], origin + dt.timedelta(ahead)
        due = 155 * ((date >= dt.date(2026, 5, 12)) + (date >= dt.date(2026, 5, 11)))
        assert abs(row.balance_pred - (at_origin - 10 * ahead + due)) < 1e-6 and row.paid
        assert row.balance_lower <= row.balance_pred <= row.balance_upper
        assert first["B", ahead][3:6] == (7.0, 7.0, 7.0) and not first["B", ahead].paid
    assert first["B", 1].balance == 7.0 and first["B", 2].balance == -43.0
    forecast = lambda df: {tuple(r)[:6] for r in df.where(df.origin == origin).collect()}
    assert forecast(made(known)) == forecast(both)

    scored = cashflow.payday_forecast_accuracy(both).collect()
    errors = lambda of: sum(abs(r.balance - of(r)) for (c, _), r in first.items() if c == "A")
    inside = sum(r.balance_lower <= r.balance <= r.balance_upper for r in first.values())
    assert [(r.origin, r.n) for r in scored] == [(origin, 60)]
    assert abs(scored[0].error_ratio - errors(lambda r: r.balance_pred) / errors(lambda r: r.naive_balance)) < 1e-9
    assert abs(scored[0].coverage_pct - 100 * inside / 60) < 1e-9
