"""Periods answered from daily sketches stay within their error bounds."""

import datetime as dt

import numpy as np

from liqscope.operators import sketches
from liqscope.plans import queries
from tests.bank import accounts, txns


def test_quartiles_and_customers_of_a_period(spark, sf001):
    found = queries.period_summary_approx(spark, sf001).collect()
    pop = queries.population_build(spark, sf001).where("segment is not null").toPandas()
    assert len(found) == 4 * pop.segment.nunique()
    for r in found:
        held = np.sort(pop.balance[(pop.segment == r.segment) & (pop.date >= r.period_start) & (pop.date <= r.period_end)].to_numpy())
        assert r.n == len(held)
        for q, value in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            low, high = np.searchsorted(held, value, "left") + 1, np.searchsorted(held, value, "right")
            assert low - max(1, 0.02 * r.n) <= q * r.n <= high + max(1, 0.02 * r.n)


def test_customers_active_on_many_days_count_once(spark):
    many = {f"C{i}": 0 for i in range(3000)}
    feed = txns(spark, [(2 * i + d, c, 3 + d, 1, None) for i, c in enumerate(many) for d in (0, 1)] + [(-1, "unknown", 3, 1, None)])
    people = accounts(spark, many)
    pop = spark.createDataFrame([("s", dt.date(2026, 3, 5 + d), 1.0) for d in range(3)], "segment string, date date, balance double")
    daily = sketches.daily_sketches(pop, feed, people)
    both, quiet = (sketches.period_summary(daily, [(dt.date(2026, 3, a), dt.date(2026, 3, b))]).first().active_customers for a, b in ((5, 6), (7, 7)))
    assert abs(both - 3000) <= 150 and quiet == 0
