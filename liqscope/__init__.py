"""liqscope: customer liquidity-risk analytics on Apache Spark.

The library turns a posted-transaction feed and an account master into a
daily (customer, day) balance panel, scores each day, forecasts balances,
raises early-warning alerts, runs stress scenarios and produces portfolio
reports, statistical tests and models. Every operator is a function from
DataFrames to a DataFrame; nothing is collected to the Spark driver except
model parameters and a handful of scalars.
"""

from liqscope.params import RiskParams

__all__ = ["RiskParams"]
