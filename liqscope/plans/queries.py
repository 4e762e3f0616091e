"""Ready-to-run reports: each function takes a SparkSession and the folder holding the
raw tables (txns, accounts, segment_dim, scenarios as Parquet) and returns a DataFrame.

These are the entry points a data team schedules or calls from a notebook.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from liqscope.functions.columns import normalize_segment
from liqscope.operators import anomalies as an
from liqscope.operators import backtest as bt
from liqscope.operators import briefs as br
from liqscope.operators import cashflow as cf
from liqscope.operators import forecast as fc
from liqscope.operators import panel
from liqscope.operators import profiles
from liqscope.operators import profiling as pf
from liqscope.operators import reports as rp
from liqscope.operators import restatement, sketches
from liqscope.operators import segment_reports as sr
from liqscope.operators import stress as st
from liqscope.operators.population import population
from liqscope.plans import jobs, refresh
from liqscope.plans.workspace import RiskWorkspace
from liqscope.sources import store
from liqscope.streaming import feed

# Customer and segment shown by the single-customer and picker views when none is chosen.
DEFAULT_CUSTOMER = "CB0000000007"
DEFAULT_SEGMENT = "gig_worker"
DEFAULT_SEGMENT_FILTER = ("gig_worker", "sme_distressed")

# The weekly run before the last: what had been booked by then, and the days it covered.
LAST_WEEK_BOOKED = dt.datetime(2026, 5, 24)
LAST_WEEK_END = dt.date(2026, 5, 23)
# Past dates from which the forecast is tested.
BACKTEST_DATES = tuple(dt.date(2026, 4, 2) + dt.timedelta(weeks=i) for i in range(5))


def _ws(spark: SparkSession, root: str) -> RiskWorkspace:
    return RiskWorkspace(spark, root)


def _table(df: DataFrame, name: str, root: str, tables: str | None) -> DataFrame:
    """Write a result table in the place of the last run's and read it back; `tables` defaults to a folder for `root`."""
    return store.replace_table(df, tables or jobs.tables_dir(df.sparkSession, root), name)


# Panel and population -----------------------------------------------------------

def daily_balance_panel(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    return _table(_ws(spark, root).panel, "daily_panel", root, tables)


def txn_quarantine(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    return _table(_ws(spark, root).quarantine, "txn_quarantine", root, tables)


def txn_quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    return panel.quarantine_summary(_ws(spark, root).quarantine)


def population_build(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    ws = _ws(spark, root)
    return _table(population(ws.txns, ws.accounts, ws.params), "population", root, tables)


def population_refresh(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Publish the population as of last week, bring it up to date with what was booked since, and report whose past changed."""
    ws, store_dir = _ws(spark, root), store_dir or jobs.fresh_dir(spark, "population")
    then = ws.as_booked(LAST_WEEK_BOOKED)
    refresh.publish_population(then.txns, ws.accounts, store_dir, ws.params)
    since = ws.txns.where(F.col("booked_at") >= F.lit(str(LAST_WEEK_BOOKED)).cast("timestamp_ntz"))
    refresh.refresh_population(ws.txns, since, ws.accounts, store_dir, ws.params)
    return store.replace_table(restatement.restated_accounts(then.txns, ws.txns, ws.accounts, ws.params), store_dir, "restatements")


def customer_profiles(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    return _table(_ws(spark, root).profiles, "population_meta", root, tables)


def segment_daily_summary(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    ws = _ws(spark, root)
    return _table(profiles.segment_daily_summary(ws.population, ws.params), "segment_summary", root, tables)


def customer_features(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    return _table(_ws(spark, root).features, "customer_features", root, tables)


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return _ws(spark, root).snapshot


# Anomalies ------------------------------------------------------------------------

def zscore_anomalies(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    return _table(_ws(spark, root).anomalies, "anomalies", root, tables)


def ews_console(spark: SparkSession, root: str, segments=()) -> DataFrame:
    """The most severe alerts of the given segments; of all if none are named."""
    ws = _ws(spark, root)
    return an.ews_console(rp.filter_segments(ws.anomalies, segments), ws.segment_dim)


def critical_anomalies(spark: SparkSession, root: str) -> DataFrame:
    ws = _ws(spark, root)
    return an.critical_anomalies(ws.anomalies, ws.profiles)


def anomaly_counts(spark: SparkSession, root: str) -> DataFrame:
    return an.anomaly_counts(_ws(spark, root).anomalies)


def breach_stats(spark: SparkSession, root: str) -> DataFrame:
    return an.breach_stats(_ws(spark, root).anomalies)


def recent_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return an.recent_anomalies(_ws(spark, root).anomalies)


def _one_customer(spark: SparkSession, root: str, customer_id: str) -> RiskWorkspace:
    """A workspace restricted to one account.

    Every measure of an account depends only on its own records. A record's
    latest version can name another account than an earlier one, so the
    workspace keeps every version of each transaction that ever named this
    account (the filter is pushed into the Parquet scan), and the usual
    de-duplication then picks the latest.
    """
    ws = _ws(spark, root)
    one = F.col("customer_id") == customer_id
    touched = ws.txns.where(one).select("txn_id").distinct()
    ws.__dict__["txns"] = ws.txns.join(touched, "txn_id", "left_semi")
    ws.__dict__["accounts"] = ws.accounts.where(one)
    return ws


def anomaly_markers(spark: SparkSession, root: str, customer_id: str = DEFAULT_CUSTOMER) -> DataFrame:
    return an.anomaly_markers(_one_customer(spark, root, customer_id).anomalies, customer_id)


def trailing_anomalies(spark: SparkSession, root: str) -> DataFrame:
    ws = _ws(spark, root)
    return an.trailing_anomalies(ws.population, ws.backtest_end, ws.params.horizon, p=ws.params)


def band_anomalies(spark: SparkSession, root: str) -> DataFrame:
    ws = _ws(spark, root)
    cut = ws.backtest()
    return an.band_anomalies(cut.forecasts, ws.population)


def forecast_backtest(spark: SparkSession, root: str, cutoffs=BACKTEST_DATES) -> DataFrame:
    ws = _ws(spark, root)
    return bt.forecast_accuracy(bt.forecast_outcomes(ws.population, ws.summary, cutoffs, ws.params))


def early_warning_backtest(spark: SparkSession, root: str) -> DataFrame:
    ws = _ws(spark, root)
    return bt.warning_accuracy(bt.forecast_outcomes(ws.population, ws.summary, [ws.backtest_end], ws.params))


def risk_watch_changes(spark: SparkSession, root: str) -> DataFrame:
    ws = _ws(spark, root)
    then = ws.as_booked(LAST_WEEK_BOOKED, LAST_WEEK_END)
    return rp.risk_watch_changes(*(rp.watch_state(w.profiles, w.forecasts) for w in (then, ws)))


# Cash flow -------------------------------------------------------------------------

def payday_gaps(spark: SparkSession, root: str) -> DataFrame:
    ws = _ws(spark, root)
    return cf.payday_gaps(ws.panel, ws.txns, ws.params)


def overdraft_episodes(spark: SparkSession, root: str) -> DataFrame:
    ws = _ws(spark, root)
    return cf.overdraft_episodes(ws.panel, ws.txns, ws.params)


def payday_cashflow_forecast(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    """Forecast from the span's end and, to measure it, from one horizon earlier; its errors are written beside it."""
    ws = _ws(spark, root)
    made = _table(cf.payday_forecast(ws.panel, ws.txns, [ws.backtest_end, ws.params.span_end], ws.params), "payday_forecast", root, tables)
    _table(cf.payday_forecast_accuracy(made), "payday_forecast_accuracy", root, tables)
    return made.select("customer_id", "origin", "date", "balance_pred", "balance_lower", "balance_upper")


def income_shock_stress(spark: SparkSession, root: str) -> DataFrame:
    ws = _ws(spark, root)
    return cf.income_shock_stress(ws.panel, ws.income_shocks, ws.params)


def savings_offers(spark: SparkSession, root: str) -> DataFrame:
    ws = _ws(spark, root)
    return rp.savings_offers(ws.population, ws.forecasts, ws.segment_dim, ws.params)


# Views and filters ----------------------------------------------------------------

def customer_balance_trend(spark: SparkSession, root: str, customer_id: str = DEFAULT_CUSTOMER) -> DataFrame:
    return rp.customer_balance_trend(_one_customer(spark, root, customer_id).population, customer_id)


def segment_customers(spark: SparkSession, root: str, segment: str = DEFAULT_SEGMENT) -> DataFrame:
    return rp.segment_customers(panel.account_master(_ws(spark, root).accounts), segment)


def segment_filter(spark: SparkSession, root: str, segments=DEFAULT_SEGMENT_FILTER) -> DataFrame:
    ws = _ws(spark, root)
    accounts = rp.filter_segments(ws.accounts.withColumn("segment", normalize_segment(F.col("segment"))), segments)
    return population(ws.txns, accounts, ws.params)


def exposure_band_daily(spark: SparkSession, root: str) -> DataFrame:
    return rp.exposure_band_daily(_ws(spark, root).population)


def segment_enrichment(spark: SparkSession, root: str) -> DataFrame:
    ws = _ws(spark, root)
    return rp.segment_enrichment(ws.profiles, ws.segment_dim)


def features_with_profile(spark: SparkSession, root: str) -> DataFrame:
    ws = _ws(spark, root)
    return rp.features_with_profile(ws.features, ws.profiles)


def customer_detail(spark: SparkSession, root: str) -> DataFrame:
    ws = _ws(spark, root)
    return rp.customer_detail(ws.population, ws.snapshot, ws.profiles, ws.forecast_meta, ws.segment_dim, ws.params)


def high_velocity_customers(spark: SparkSession, root: str) -> DataFrame:
    return rp.high_velocity_customers(_ws(spark, root).population)


def segment_risk_summary(spark: SparkSession, root: str) -> DataFrame:
    return rp.segment_risk_summary(_ws(spark, root).profiles)


def revenue_opportunities(spark: SparkSession, root: str) -> DataFrame:
    ws = _ws(spark, root)
    return rp.revenue_opportunities(ws.profiles, ws.segment_dim)


def portfolio_kpis(spark: SparkSession, root: str) -> DataFrame:
    ws = _ws(spark, root)
    return rp.portfolio_kpis(ws.forecast_meta, ws.anomalies, ws.profiles)


def tier_migration_matrix(spark: SparkSession, root: str) -> DataFrame:
    ws = _ws(spark, root)
    return rp.tier_migration_matrix(rp.tier_pairs(ws.profiles, ws.forecast_meta, ws.params))


def tier_agreement_report(spark: SparkSession, root: str) -> DataFrame:
    ws = _ws(spark, root)
    return rp.classification_report(rp.tier_pairs(ws.profiles, ws.forecast_meta, ws.params))


# Forecasts ------------------------------------------------------------------------

def segment_linear_forecast(spark: SparkSession, root: str) -> DataFrame:
    return _ws(spark, root).segment_forecast


def segment_naive_baseline(spark: SparkSession, root: str) -> DataFrame:
    return _ws(spark, root).naive


def customer_forecast_linear(spark: SparkSession, root: str) -> DataFrame:
    return _ws(spark, root).forecasts


def forecast_meta_build(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    return _table(_ws(spark, root).forecast_meta, "forecast_meta", root, tables)


def drift_forecast(spark: SparkSession, root: str) -> DataFrame:
    ws = _ws(spark, root)
    return fc.drift_forecast(ws.population, ws.params)


def segment_exposure(spark: SparkSession, root: str) -> DataFrame:
    return _ws(spark, root).segment_exposure


def segment_forecast_rollup(spark: SparkSession, root: str) -> DataFrame:
    return fc.segment_forecast_rollup(_ws(spark, root).forecasts)


def customers_at_risk(spark: SparkSession, root: str) -> DataFrame:
    return rp.customers_at_risk(_ws(spark, root).forecast_meta)


def top_overdraft_flags(spark: SparkSession, root: str) -> DataFrame:
    ws = _ws(spark, root)
    return rp.top_overdraft_flags(ws.forecasts, ws.segment_dim)


def top_spike_flags(spark: SparkSession, root: str) -> DataFrame:
    ws = _ws(spark, root)
    return rp.top_spike_flags(ws.forecasts, ws.segment_dim)


def active_alerts(spark: SparkSession, root: str) -> DataFrame:
    ws = _ws(spark, root)
    return rp.active_alerts(ws.forecasts, ws.segment_dim)


# Stress ---------------------------------------------------------------------------

def spend_scenario(spark: SparkSession, root: str) -> DataFrame:
    ws = _ws(spark, root)
    return st.spend_scenario(ws.forecasts, ws.scenarios)


def stress_breach(spark: SparkSession, root: str) -> DataFrame:
    ws = _ws(spark, root)
    return st.stress_breach(ws.forecasts, ws.scenarios)


def scenario_breach_rates(spark: SparkSession, root: str) -> DataFrame:
    ws = _ws(spark, root)
    return st.scenario_breach_rates(st.stress_breach(ws.forecasts, ws.scenarios), ws.profiles)


def overdraft_zone(spark: SparkSession, root: str, amount: float = 0.0) -> DataFrame:
    return st.overdraft_zone(_ws(spark, root).forecasts, amount)


def forecast_at_day(spark: SparkSession, root: str, n: int = 14) -> DataFrame:
    ws = _ws(spark, root)
    return st.forecast_at_day(ws.profiles, ws.forecasts, n)


# Profiles of the population and the feed ----------------------------------------------

def describe_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return pf.describe_by_segment(_ws(spark, root).population)


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    return pf.box_stats(_ws(spark, root).population)


def fhs_histogram(spark: SparkSession, root: str) -> DataFrame:
    return pf.fhs_histogram(_ws(spark, root).population)


def fhs_density(spark: SparkSession, root: str) -> DataFrame:
    return pf.fhs_density(_ws(spark, root).population)


def calendar_profile(spark: SparkSession, root: str) -> DataFrame:
    return pf.calendar_profile(_ws(spark, root).population)


def risk_tier_mix(spark: SparkSession, root: str) -> DataFrame:
    return pf.risk_tier_mix(_ws(spark, root).profiles)


def dataset_overview(spark: SparkSession, root: str) -> DataFrame:
    return pf.dataset_overview(_ws(spark, root).population)


def feed_profile(spark: SparkSession, root: str) -> DataFrame:
    return pf.table_profile(_ws(spark, root).txns)


def feed_distinct_counts_approx(spark: SparkSession, root: str) -> DataFrame:
    return pf.feed_distinct_counts_approx(_ws(spark, root).txns)


def segment_balance_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return pf.segment_balance_quantiles_approx(_ws(spark, root).population)


def period_summary_approx(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    """Store one summary per segment and day, and answer the months and the whole history from them."""
    ws = _ws(spark, root)
    daily = _table(sketches.daily_sketches(ws.population, ws.txns, ws.accounts, ws.params), "segment_day_sketches", root, tables)
    return sketches.period_summary(daily, sketches.history_periods(ws.params))


def sample_rows(spark: SparkSession, root: str, n: int = 5000, seed: int = 42) -> DataFrame:
    return pf.sample_rows(_ws(spark, root).population, ["customer_id", "date"], n, seed)


# Segment views of the horizon ------------------------------------------------------------

def segment_exposure_by_week(spark: SparkSession, root: str) -> DataFrame:
    return sr.segment_exposure_by_week(_ws(spark, root).segment_exposure)


def exposure_heatmap(spark: SparkSession, root: str) -> DataFrame:
    ws = _ws(spark, root)
    return sr.exposure_heatmap(sr.segment_exposure_by_week(ws.segment_exposure), ws.segment_dim)


def segment_deep_dive(spark: SparkSession, root: str) -> DataFrame:
    ws = _ws(spark, root)
    return sr.segment_deep_dive(ws.forecast_meta, ws.segment_exposure)


def market_divergence(spark: SparkSession, root: str) -> DataFrame:
    ws = _ws(spark, root)
    return sr.market_divergence(ws.segment_forecast, ws.naive)


def forecast_vs_naive_rmse(spark: SparkSession, root: str) -> DataFrame:
    ws = _ws(spark, root)
    return sr.forecast_vs_naive_rmse(ws.segment_forecast, ws.naive)


def segment_timeline(spark: SparkSession, root: str) -> DataFrame:
    ws = _ws(spark, root)
    return sr.segment_timeline(ws.summary, ws.segment_forecast, ws.naive, ws.params)


def customer_timeline(spark: SparkSession, root: str) -> DataFrame:
    ws = _ws(spark, root)
    return sr.customer_timeline(ws.population, ws.forecasts, ws.anomalies)


# Statistical tests -----------------------------------------------------------------------

MODEL_FEATURES = ("bal_mean", "bal_std", "bal_min", "bal_max", "bal_trend", "bal_cv", "fhs_mean", "fhs_std",
                  "runway_mean", "vel_mean", "vel_max")
DAILY_MEASURES = ("balance", "fhs", "liquidity_runway", "spend_velocity_ratio")


# Streams ---------------------------------------------------------------------------------

stream_daily_balances = feed.stream_daily_balances
stream_overdraft_alerts = feed.stream_overdraft_alerts
stream_segment_flows = feed.stream_segment_flows


# Models ----------------------------------------------------------------------------------


# Briefs ------------------------------------------------------------------------------------

def segment_briefs(spark: SparkSession, root: str) -> DataFrame:
    ws = _ws(spark, root)
    return br.segment_briefs(sr.segment_deep_dive(ws.forecast_meta, ws.segment_exposure), ws.segment_dim)


def customer_briefs(spark: SparkSession, root: str) -> DataFrame:
    ws = _ws(spark, root)
    detail = rp.customer_detail(ws.population, ws.snapshot, ws.profiles, ws.forecast_meta, ws.segment_dim, ws.params)
    return br.customer_briefs(detail, st.forecast_at_day(ws.profiles, ws.forecasts, 14))


# Jobs --------------------------------------------------------------------------------------

segment_balance_forecast = jobs.segment_balance_forecast
customer_balance_forecast = jobs.customer_balance_forecast
customer_holt_winters_forecast = jobs.customer_holt_winters_forecast
holt_trend_forecast = jobs.holt_trend_forecast
statistical_tests_report = jobs.statistical_tests_report
publish_tables = jobs.publish_tables
export_csv_tables = jobs.export_csv_tables
dashboard_table_load = jobs.dashboard_table_load
nightly_risk_run = jobs.nightly_risk_run
