"""Queries that build a result table write it, and a rerun replaces it."""

from collections import Counter

import pytest

from liqscope.plans import queries, reference_sql
from tests.compare import compare

TABLES = {
    "daily_balance_panel": "daily_panel", "txn_quarantine": "txn_quarantine", "population_build": "population",
    "customer_profiles": "population_meta", "segment_daily_summary": "segment_summary",
    "customer_features": "customer_features", "zscore_anomalies": "anomalies", "forecast_meta_build": "forecast_meta",
}


@pytest.mark.parametrize("query", TABLES)
def test_written_table_is_replaced_on_rerun(spark, sf0001, tmp_path, query):
    for _ in range(2):
        returned = getattr(queries, query)(spark, sf0001, str(tmp_path))
    held = spark.read.parquet(str(tmp_path / TABLES[query]))
    assert held.columns == returned.columns and held.count() == returned.count()
    assert not compare(held, sf0001, reference_sql.all_queries()[query])


def test_quarantine_summary_counts_every_rejected_record(spark, sf0001):
    rejected = queries.txn_quarantine(spark, sf0001).collect()
    want = Counter((r.reason, r.ts and r.ts.date()) for r in rejected)
    rows = queries.txn_quarantine_summary(spark, sf0001).collect()
    assert len(rows) == len(want) and {(r.reason, r.value_date): r.n_txns for r in rows} == want
