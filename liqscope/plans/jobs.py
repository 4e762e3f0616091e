"""Batch jobs that write their outputs: forecasting, statistical report, publishing,
CSV export, the dashboard load and the restartable nightly run.

Every job writes under an output folder it is given (or one under the
session's shared checkpoint folder) and never deletes anything.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liqscope.operators import forecast as fc
from liqscope.operators import smoothing as sm
from liqscope.operators import stats as sx
from liqscope.plans.storage import checkpoint_dir
from liqscope.plans.workspace import RiskWorkspace
from liqscope.sources import store


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new run folder under the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "liqscope-runs", f"{name}-{uuid.uuid4().hex}")


def tables_dir(spark: SparkSession, root: str) -> str:
    """The folder for the result tables of one data folder, always the same, so that a rerun replaces them."""
    return os.path.join(checkpoint_dir(spark), "liqscope-tables", hashlib.md5(root.encode()).hexdigest())


# Forecasting ----------------------------------------------------------------------------

def segment_smoothing_forecast(ws: RiskWorkspace) -> DataFrame:
    """Seasonal Holt-Winters per segment's median balance, falling back to trend, then a line."""
    series = ws.summary.where(F.col("segment").isNotNull())
    return sm.smoothing_forecast(series, ["segment"], "median_balance", "auto", ws.params)


def segment_forecast_table(ws: RiskWorkspace, seg_model: DataFrame, customer_fc: DataFrame) -> DataFrame:
    """The published segment forecast table: model path and band, naive baseline, exposure and divergence."""
    naive = fc.segment_naive_baseline(ws.summary, seg_model, ws.params)
    exposure = fc.segment_exposure(customer_fc, ws.population, ws.params).drop("forecast_week")
    df = seg_model.join(naive, ["segment", "date"], "left").join(exposure, ["segment", "date"], "left")
    return df.select("date", "segment", "forecast_week", F.col("balance_pred").alias("median_balance"),
                     F.col("naive_balance").alias("median_naive"), F.col("balance_lower").alias("p25_balance"),
                     F.col("balance_upper").alias("p75_balance"), "liquidity_exposure_pct", "stress_exposure_pct",
                     "median_fhs", (F.col("balance_pred") - F.col("naive_balance")).alias("market_divergence"),
                     "method", "residual_std")


def segment_balance_forecast(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Fit the segment models, build the segment forecast table, write it and the forecast metrics."""
    ws = RiskWorkspace(spark, root)
    out_dir = out_dir or fresh_dir(spark, "forecasting")
    seg_model = ws.materialized(segment_smoothing_forecast(ws))
    customer = fc.customer_forecast(ws.population, seg_model, ws.params)
    table = segment_forecast_table(ws, seg_model, customer)
    table.write.parquet(os.path.join(out_dir, "segment_forecasts"))
    metrics = seg_model.groupBy("segment").agg(
        F.first("method").alias("method"), F.first("residual_std").alias("residual_std"),
        F.first("alpha").alias("alpha"), F.first("beta").alias("beta"), F.first("gamma").alias("gamma"))
    metrics.coalesce(1).write.json(os.path.join(out_dir, "forecast_metrics"))
    return spark.read.parquet(os.path.join(out_dir, "segment_forecasts"))


def customer_balance_forecast(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Top-down customer forecasts from the Holt-Winters segment models, written as the forecasts table."""
    ws = RiskWorkspace(spark, root)
    out_dir = out_dir or fresh_dir(spark, "customer-forecast")
    seg_model = ws.materialized(segment_smoothing_forecast(ws))
    customer = fc.customer_forecast(ws.population, seg_model, ws.params)
    path = os.path.join(out_dir, "forecasts")
    store.layout(customer, "forecasts").write.parquet(path)
    return spark.read.parquet(path)


def customer_holt_winters_forecast(spark: SparkSession, root: str) -> DataFrame:
    ws = RiskWorkspace(spark, root)
    return sm.smoothing_forecast(ws.population, ["customer_id"], "balance", "seasonal", ws.params)


def holt_trend_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Trend-only smoothing for every segment's median balance and every customer's balance."""
    ws = RiskWorkspace(spark, root)
    seg = sm.smoothing_forecast(ws.summary.where(F.col("segment").isNotNull()), ["segment"], "median_balance",
                                "trend", ws.params)
    cust = sm.smoothing_forecast(ws.population, ["customer_id"], "balance", "trend", ws.params)
    cols = ["level", "key", "date", "forecast_index", "forecast_week", "balance_pred", "balance_lower",
            "balance_upper", "residual_std", "alpha", "beta"]
    return (seg.select(F.lit("segment").alias("level"), F.col("segment").alias("key"), *cols[2:])
            .unionByName(cust.select(F.lit("customer").alias("level"), F.col("customer_id").alias("key"), *cols[2:])))


# Statistical report ----------------------------------------------------------------------

def statistical_tests(ws: RiskWorkspace) -> DataFrame:
    """ANOVA, chi-square, Welch t, Pearson and Spearman as one long table."""
    cols = ["test", "statistic", "dof", "p_value", "significant", "n"]
    an = sx.anova(ws.features, "bal_mean", "segment", "anova_bal_mean").select(
        "test", F.col("f_stat").alias("statistic"), F.col("df_between").cast("double").alias("dof"), "p_value",
        "significant", (F.col("df_within") + F.col("df_between") + 1).alias("n"))
    chi = sx.chi_square(ws.profiles, "segment", "risk_tier").select(
        F.lit("chi_square_segment_tier").alias("test"), F.col("chi2").alias("statistic"),
        F.col("dof").cast("double").alias("dof"), "p_value", "significant", F.lit(None).cast("long").alias("n"))
    welch = sx.welch_ttest(ws.features, "fhs_mean", "segment", "stable_salaried", "sme_distressed").select(
        F.lit("welch_fhs_mean").alias("test"), F.col("t_stat").alias("statistic"), "dof", "p_value",
        "significant", (F.col("n_a") + F.col("n_b")).alias("n"))
    pear = sx.pearson_test(ws.population, "balance", "fhs").select(
        F.lit("pearson_balance_fhs").alias("test"), F.col("r").alias("statistic"),
        (F.col("n") - 2).cast("double").alias("dof"), "p_value", "significant", "n")
    spear = sx.spearman_test(ws.population, "spend_velocity_ratio", "fhs", "spearman_velocity_fhs").select(
        "test", F.col("rho").alias("statistic"), (F.col("n") - 2).cast("double").alias("dof"), "p_value",
        "significant", "n")
    return an.select(*cols).unionByName(chi.select(*cols)).unionByName(welch.select(*cols)) \
        .unionByName(pear.select(*cols)).unionByName(spear.select(*cols))


def statistical_tests_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Run the tests and write them as one JSON report (one object per test)."""
    ws = RiskWorkspace(spark, root)
    out_dir = out_dir or fresh_dir(spark, "tests")
    path = os.path.join(out_dir, "statistical_tests")
    statistical_tests(ws).coalesce(1).write.json(path)
    return spark.read.schema("test string, statistic double, dof double, p_value double, significant boolean, "
                             "n bigint").json(path)


# Publishing -------------------------------------------------------------------------------

def result_tables(ws: RiskWorkspace) -> dict[str, DataFrame]:
    return {
        "population": ws.population,
        "population_meta": ws.profiles,
        "segment_summary": ws.summary,
        "forecasts": ws.forecasts,
        "anomalies": ws.anomalies,
        "forecast_meta": ws.forecast_meta,
    }


def publish_tables(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    ws = RiskWorkspace(spark, root)
    return store.publish(spark, result_tables(ws), store_dir or fresh_dir(spark, "store"))


def export_csv_tables(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    ws = RiskWorkspace(spark, root)
    tables = dict(result_tables(ws))
    tables["customer_features"] = ws.features
    tables["segment_forecasts"] = ws.segment_forecast
    order = ["population", "population_meta", "segment_summary", "customer_features", "forecasts",
             "segment_forecasts", "anomalies", "forecast_meta"]
    return store.export_csv(spark, {k: tables[k] for k in order}, out_dir or fresh_dir(spark, "csv"))


def dashboard_table_load(spark: SparkSession, root: str) -> DataFrame:
    """Publish, export CSVs, then load the seven dashboard tables with their fallbacks.

    The segment forecast table is exported as CSV but not published, so it
    comes from the CSV fallback; one row per table with its source and rows.
    """
    run = fresh_dir(spark, "dashboard")
    store_dir, csv_dir = os.path.join(run, "store"), os.path.join(run, "csv")
    publish_tables(spark, root, store_dir).collect()
    ws = RiskWorkspace(spark, root)
    store.export_csv(spark, {"segment_forecasts": ws.segment_forecast}, csv_dir).collect()
    loaded = store.load_dashboard_tables(spark, store_dir, csv_dir)
    rows = [(name, source, df.count()) for name, (source, df) in loaded.items()]
    return spark.createDataFrame(rows, "table_name string, source string, row_count bigint")


# Nightly run --------------------------------------------------------------------------------

class Steps:
    """Steps of a batch in one run folder: a step that was published is skipped on restart.

    A stopped attempt publishes nothing, so what it left behind does no harm.
    """

    def __init__(self, spark: SparkSession, run_dir: str):
        self.spark, self.run_dir, self.log = spark, run_dir, []

    def __call__(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        start = time.time()
        out = store.read_published(self.spark, self.run_dir, name)
        status = "done" if out is None else "skipped"
        if out is None:
            store.publish(self.spark, {name: build()}, self.run_dir)
            out = store.read_published(self.spark, self.run_dir, name)
        self.log.append((name, status, out.count(), round(time.time() - start, 3)))
        return out


def nightly_risk_run(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """The whole batch in order: one row per step with its status, rows and seconds.

    Passing the same `run_dir` again resumes after the last completed step. The dashboard tables are
    published in `<run_dir>/store`; the metrics of the models name the folder that holds them.
    """
    from liqscope.operators import ml
    from liqscope.operators import panel as pn

    run_dir = run_dir or fresh_dir(spark, "nightly")
    ws = RiskWorkspace(spark, root)
    step = Steps(spark, run_dir)

    def with_models(build: Callable[[RiskWorkspace, str], DataFrame]) -> DataFrame:
        folder = os.path.join(run_dir, "models", store.new_stamp())
        return build(ws, folder).withColumn("model_dir", F.lit(folder))

    step("panel", lambda: ws.panel)
    step("quarantine", lambda: pn.quarantine(ws.txns, ws.accounts, ws.params))
    ws.__dict__["population"] = step("population", lambda: ws.population)
    ws.__dict__["profiles"] = step("population_meta", lambda: ws.profiles)
    ws.__dict__["summary"] = step("segment_summary", lambda: ws.summary)
    ws.__dict__["features"] = step("customer_features", lambda: ws.features)
    step("risk_model_metrics", lambda: with_models(ml.risk_classifier_metrics))
    step("cluster_sweep", lambda: with_models(ml.cluster_sweep_report))
    seg_model = step("segment_forecasts", lambda: segment_smoothing_forecast(ws))
    ws.__dict__["forecasts"] = step("forecasts", lambda: fc.customer_forecast(ws.population, seg_model, ws.params))
    step("segment_outlook", lambda: segment_forecast_table(ws, seg_model, ws.forecasts))
    ws.__dict__["anomalies"] = step("anomalies", lambda: ws.anomalies)
    step("statistical_tests", lambda: statistical_tests(ws))
    forecast_meta = step("forecast_meta", lambda: ws.forecast_meta)
    step("published", lambda: store.publish(spark, {
        "population": ws.population, "population_meta": ws.profiles, "segment_summary": ws.summary,
        "forecasts": ws.forecasts, "segment_forecasts": seg_model, "anomalies": ws.anomalies,
        "forecast_meta": forecast_meta}, os.path.join(run_dir, "store")))
    return spark.createDataFrame(step.log, "step string, status string, rows bigint, seconds double")
