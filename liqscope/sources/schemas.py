"""Declared schemas of the raw inputs and of every published result table."""

from __future__ import annotations

from pyspark.sql import types as T

TXNS = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("booked_at", T.TimestampNTZType()),
    T.StructField("amount_cents", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("description", T.StringType()),
])

ACCOUNTS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("opening_cents", T.LongType()),
    T.StructField("opened_on", T.DateType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

SEGMENT_DIM = T.StructType([
    T.StructField("segment", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("label", T.StringType()),
    T.StructField("opportunity", T.StringType()),
    T.StructField("action", T.StringType()),
])

SCENARIOS = T.StructType([
    T.StructField("scenario_id", T.IntegerType()),
    T.StructField("spend_amount", T.DoubleType()),
    T.StructField("shock", T.DoubleType()),
])

INCOME_SHOCKS = T.StructType([
    T.StructField("shock_id", T.LongType()),
    T.StructField("scenario", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("income_cut", T.DoubleType()),
    T.StructField("spend_rise", T.DoubleType()),
])

INPUTS = {
    "txns": TXNS,
    "accounts": ACCOUNTS,
    "segment_dim": SEGMENT_DIM,
    "scenarios": SCENARIOS,
    "income_shocks": INCOME_SHOCKS,
}


_TYPES = {
    "STRING": T.StringType(), "DATE": T.DateType(), "DOUBLE": T.DoubleType(), "BIGINT": T.LongType(),
    "INT": T.IntegerType(), "BOOLEAN": T.BooleanType(), "TIMESTAMP_NTZ": T.TimestampNTZType(),
}


def ddl(text: str) -> T.StructType:
    """Build a StructType from `name TYPE, ...` with the flat column types used here.

    Works without a running SparkSession, so modules can be imported on executors.
    """
    fields = []
    for item in text.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name.upper()]))
    return T.StructType(fields)


# Result tables, in the column order they are written.
POPULATION = ddl(
    "customer_id STRING, date DATE, segment STRING, balance DOUBLE, fhs DOUBLE, "
    "liquidity_runway DOUBLE, spend_velocity_ratio DOUBLE")
POPULATION_META = ddl(
    "customer_id STRING, segment STRING, risk_tier STRING, avg_fhs DOUBLE, "
    "green_days BIGINT, n_days BIGINT")
SEGMENT_SUMMARY = ddl(
    "date DATE, segment STRING, median_balance DOUBLE, mean_fhs DOUBLE, pct_fhs_danger DOUBLE")
FORECASTS = ddl(
    "customer_id STRING, date DATE, segment STRING, balance_pred DOUBLE, balance_upper DOUBLE, "
    "balance_lower DOUBLE, naive_balance DOUBLE, balance_stressed DOUBLE, "
    "ews_overdraft_flag BOOLEAN, ews_seasonal_spike BOOLEAN")
SEGMENT_FORECASTS = ddl(
    "segment STRING, date DATE, forecast_index INT, forecast_week BIGINT, balance_pred DOUBLE, "
    "balance_lower DOUBLE, balance_upper DOUBLE, residual_std DOUBLE, method STRING")
ANOMALIES = ddl(
    "customer_id STRING, date DATE, segment STRING, actual_balance DOUBLE, yhat DOUBLE, "
    "yhat_lower DOUBLE, anomaly_severity STRING")
FORECAST_META = ddl(
    "customer_id STRING, segment STRING, forecast_fhs_day14 DOUBLE, forecast_fhs_day30 DOUBLE, "
    "fhs_trend DOUBLE, overdraft_days BIGINT, min_forecast_balance DOUBLE, n_anomalies BIGINT")
CUSTOMER_FEATURES = ddl(
    "customer_id STRING, bal_mean DOUBLE, bal_std DOUBLE, bal_min DOUBLE, bal_max DOUBLE, "
    "bal_last DOUBLE, bal_trend DOUBLE, fhs_mean DOUBLE, fhs_std DOUBLE, fhs_last DOUBLE, "
    "runway_mean DOUBLE, runway_last DOUBLE, vel_mean DOUBLE, vel_max DOUBLE, segment STRING, "
    "bal_cv DOUBLE")

# The seven tables the dashboard reads, by their published names.
PUBLISHED = {
    "population": POPULATION,
    "population_meta": POPULATION_META,
    "segment_summary": SEGMENT_SUMMARY,
    "forecasts": FORECASTS,
    "segment_forecasts": SEGMENT_FORECASTS,
    "anomalies": ANOMALIES,
    "forecast_meta": FORECAST_META,
}


def conform(df, schema: T.StructType):
    """Select and cast the columns of `schema`, in its order."""
    from pyspark.sql import functions as F
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
