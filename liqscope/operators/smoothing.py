"""Exponential-smoothing forecasts of many series in parallel.

Each key's series (at most one value per day, so bounded by the history length) becomes one array. Python
gets batches of arrays and fits all series of a batch together; see `liqscope.functions.smoothing`.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liqscope.functions import smoothing
from liqscope.functions.columns import forecast_week
from liqscope.params import DEFAULT, RiskParams

METHODS = {-1: "linear_trend", 0: "holt_winters_trend"}


def smoothing_forecast(series: DataFrame, keys: Sequence[str], y: str, mode: str = "auto",
                       p: RiskParams = DEFAULT) -> DataFrame:
    """Forecast `p.horizon` days per key with an 80% band.

    mode: 'seasonal' (additive trend + weekly season), 'trend' (no season), or
    'auto' (seasonal, falling back to trend, then to a straight line).
    Keys with fewer than `p.min_points` values give no rows.
    """
    keys = list(keys)
    seasons = {"seasonal": (p.season,), "trend": (0,), "auto": (p.season, 0)}[mode]
    point = F.struct("date", F.col(y).cast("double").alias("y"))
    held = series.where(F.col(y).isNotNull()).groupBy(*keys).agg(F.sort_array(F.collect_list(point)).alias("points"))
    held = held.where(F.size("points") >= p.min_points).select(
        *keys, F.get("points", F.size("points") - 1)["date"].alias("last"), F.col("points.y").alias("values"))
    fields = [f"{k} {dict(series.dtypes)[k]}" for k in keys] + [
        "last date", "path array<double>", "residual_std double", "method string", "alpha double", "beta double", "gamma double"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for _, part in rows.groupby(rows["values"].map(len)):
                path, spread, used, params = smoothing.best_forecasts(
                    np.stack(part["values"].to_list()), p.horizon, seasons, mode == "auto")
                fitted = part.drop(columns="values").assign(
                    path=list(path), residual_std=spread, method=[METHODS.get(m, "holt_winters_seasonal") for m in used],
                    alpha=params[:, 0], beta=params[:, 1], gamma=params[:, 2])
                yield fitted[used > -2]

    out = held.mapInPandas(run, ", ".join(fields)).select("*", F.posexplode("path").alias("forecast_index", "balance_pred"))
    half = p.band_z * F.col("residual_std")
    return out.select(*keys, F.date_add("last", F.col("forecast_index") + 1).alias("date"), "forecast_index", "balance_pred",
                      (F.col("balance_pred") - half).alias("balance_lower"), (F.col("balance_pred") + half).alias("balance_upper"),
                      "residual_std", "method", "alpha", "beta", "gamma", forecast_week(F.col("forecast_index")).alias("forecast_week"))
