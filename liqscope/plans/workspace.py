"""Lazily derived tables of one data set.

A `RiskWorkspace` reads the four raw inputs of a folder and exposes every
derived table as a property. Each property is a lazy DataFrame built once
per workspace; Spark plans each request as one graph, and identical
sub-plans (the panel under several reports) are reused as shared
exchanges within a query.

The population, the segment summary, the customer features and the customer
forecast sit at the root of long chains; they are checkpointed once per workspace (see
`liqscope.plans.storage`) so that reports built on them plan and recover
from the checkpoint instead of re-deriving everything from the raw feed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liqscope.operators import anomalies, forecast, panel, population, profiles
from liqscope.params import DEFAULT, RiskParams
from liqscope.plans.storage import materialize
from liqscope.sources import tables


class RiskWorkspace:
    def __init__(self, spark: SparkSession, root: str, params: RiskParams = DEFAULT):
        self.spark = spark
        self.root = root
        self.params = params

    def materialized(self, df: DataFrame) -> DataFrame:
        return materialize(df)

    # Raw inputs -----------------------------------------------------------
    @cached_property
    def txns(self) -> DataFrame:
        return tables.read_txns(self.spark, self.root)

    @cached_property
    def accounts(self) -> DataFrame:
        return tables.read_accounts(self.spark, self.root)

    @cached_property
    def segment_dim(self) -> DataFrame:
        return tables.read_segment_dim(self.spark, self.root)

    @cached_property
    def scenarios(self) -> DataFrame:
        return tables.read_scenarios(self.spark, self.root)

    @cached_property
    def income_shocks(self) -> DataFrame:
        return tables.read_income_shocks(self.spark, self.root)

    # Panel and population ---------------------------------------------------
    @cached_property
    def panel(self) -> DataFrame:
        return panel.daily_panel(self.txns, self.accounts, self.params)

    @cached_property
    def quarantine(self) -> DataFrame:
        return panel.quarantine(self.txns, self.accounts, self.params)

    @cached_property
    def population(self) -> DataFrame:
        return materialize(population.population(self.txns, self.accounts, self.params))

    @cached_property
    def profiles(self) -> DataFrame:
        return profiles.customer_profiles(self.population, self.params)

    @cached_property
    def summary(self) -> DataFrame:
        return materialize(profiles.segment_daily_summary(self.population, self.params))

    @cached_property
    def features(self) -> DataFrame:
        return materialize(profiles.customer_features(self.population))

    @cached_property
    def snapshot(self) -> DataFrame:
        return profiles.latest_snapshot(self.population)

    @cached_property
    def anomalies(self) -> DataFrame:
        return anomalies.zscore_anomalies(self.population, self.params)

    # Forecasts ------------------------------------------------------------
    @cached_property
    def segment_forecast(self) -> DataFrame:
        return forecast.segment_linear_forecast(self.summary, self.params)

    @cached_property
    def naive(self) -> DataFrame:
        return forecast.segment_naive_baseline(self.summary, self.segment_forecast, self.params)

    @cached_property
    def forecasts(self) -> DataFrame:
        return materialize(forecast.customer_forecast(self.population, self.segment_forecast, self.params))

    @cached_property
    def forecast_meta(self) -> DataFrame:
        return forecast.forecast_meta(self.population, self.forecasts, self.anomalies, self.params)

    @cached_property
    def segment_exposure(self) -> DataFrame:
        return forecast.segment_exposure(self.forecasts, self.population, self.params)

    # Earlier states -----------------------------------------------------------
    def as_booked(self, before: dt.datetime, span_end: dt.date | None = None) -> "RiskWorkspace":
        """The same data as it stood when only the records booked before a time had arrived."""
        then = RiskWorkspace(self.spark, self.root, replace(self.params, span_end=span_end or self.params.span_end))
        then.__dict__["txns"] = self.txns.where(F.col("booked_at") < F.lit(str(before)).cast("timestamp_ntz"))
        return then

    @property
    def backtest_end(self) -> dt.date:
        """Last history day of the backtest: the span end minus one horizon."""
        return self.params.span_end - dt.timedelta(days=self.params.horizon)

    def backtest(self) -> "RiskWorkspace":
        """The same data with the history cut at `backtest_end`.

        Every population measure is a running value, so the shortened
        population is the full one restricted to the earlier days.
        """
        cut = RiskWorkspace(self.spark, self.root, replace(self.params, span_end=self.backtest_end))
        cut.__dict__["population"] = self.population.where(F.col("date") <= F.lit(self.backtest_end))
        return cut
