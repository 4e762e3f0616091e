"""Reference SQL (DuckDB dialect) stating what the reports return.

Each constant is a complete query over the raw tables registered as views
named txns, accounts, segment_dim, scenarios and income_shocks. They restate the report
definitions in plain SQL, independently of the Spark operators, and serve
as the expected results in the test suite. Shared steps are kept as CTE
text and concatenated, so every query reads the raw tables itself.
"""

from __future__ import annotations

# Shared steps -----------------------------------------------------------------------

_BASE = """
recs AS (
  SELECT txn_id, customer_id, ts, booked_at, amount_cents FROM (
    SELECT txn_id, customer_id, ts, booked_at, amount_cents,
           row_number() OVER (PARTITION BY txn_id ORDER BY booked_at DESC) AS rn
    FROM txns WHERE txn_id IS NOT NULL) WHERE rn = 1),
valid AS (
  SELECT r.customer_id, CAST(r.ts AS DATE) AS d, r.amount_cents AS a
  FROM recs r JOIN accounts ac ON r.customer_id = ac.customer_id
  WHERE r.ts IS NOT NULL AND r.amount_cents IS NOT NULL
    AND CAST(r.ts AS DATE) BETWEEN DATE '2026-03-02' AND DATE '2026-05-30'),
flows AS (
  SELECT customer_id, d,
         CAST(sum(CASE WHEN a > 0 THEN a ELSE 0 END) AS BIGINT) AS in_c,
         CAST(sum(CASE WHEN a < 0 THEN -a ELSE 0 END) AS BIGINT) AS out_c,
         count(*) AS n_txns
  FROM valid GROUP BY customer_id, d),
span_days AS (
  SELECT CAST(t.d AS DATE) AS d FROM range(DATE '2026-03-02', DATE '2026-05-31', INTERVAL 1 DAY) t(d)),
panel_c AS (
  SELECT ac.customer_id, s.d AS date, lower(trim(ac.segment)) AS segment,
         coalesce(f.in_c, 0) AS in_c, coalesce(f.out_c, 0) AS out_c,
         CAST(ac.opening_cents + sum(coalesce(f.in_c, 0) - coalesce(f.out_c, 0))
              OVER (PARTITION BY ac.customer_id ORDER BY s.d) AS BIGINT) AS bal_c,
         row_number() OVER (PARTITION BY ac.customer_id ORDER BY s.d) AS k
  FROM accounts ac CROSS JOIN span_days s
  LEFT JOIN flows f ON f.customer_id = ac.customer_id AND f.d = s.d),
pop_w AS (
  SELECT *,
         sum(out_c) OVER (PARTITION BY customer_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_out,
         sum(in_c) OVER (PARTITION BY customer_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_in,
         avg(CAST(out_c AS DOUBLE) / 100) OVER (PARTITION BY customer_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rec_out
  FROM panel_c),
pop_m AS (
  SELECT customer_id, date, segment, CAST(bal_c AS DOUBLE) / 100 AS balance,
         CASE WHEN bal_c <= 0 THEN 0.0
              WHEN cum_out = 0 THEN 365.0
              ELSE least(365.0, (CAST(bal_c AS DOUBLE) / 100) / ((CAST(cum_out AS DOUBLE) / 100) / k)) END AS runway,
         CASE WHEN cum_out = 0 THEN 1.0 ELSE rec_out / ((CAST(cum_out AS DOUBLE) / 100) / k) END AS vel,
         CASE WHEN cum_out = 0 THEN 1.0 ELSE CAST(cum_in AS DOUBLE) / CAST(cum_out AS DOUBLE) END AS gap
  FROM pop_w),
population AS (
  SELECT customer_id, date, segment, balance,
         100 * (0.40 * least(greatest(balance / 10000, 0.0), 1.0)
              + 0.25 * least(greatest(runway / 60, 0.0), 1.0)
              + 0.20 * least(greatest((2 - vel) / 2, 0.0), 1.0)
              + 0.15 * least(greatest(gap, 0.0), 1.0)) AS fhs,
         runway AS liquidity_runway, vel AS spend_velocity_ratio
  FROM pop_m),
profiles AS (
  SELECT customer_id, max(segment) AS segment,
         CASE WHEN avg(fhs) IS NULL THEN 'Medium' WHEN avg(fhs) < 35 THEN 'High'
              WHEN avg(fhs) < 60 THEN 'Medium' ELSE 'Low' END AS risk_tier,
         avg(fhs) AS avg_fhs, CAST(count(*) FILTER (WHERE fhs >= 60) AS BIGINT) AS green_days,
         CAST(count(*) AS BIGINT) AS n_days
  FROM population GROUP BY customer_id),
zstats AS (
  SELECT customer_id, avg(balance) AS m, stddev_samp(balance) AS s FROM population GROUP BY customer_id),
anomalies AS (
  SELECT * FROM (
    SELECT p.customer_id, p.date, p.segment, p.balance AS actual_balance, z.m AS yhat,
           z.m - 1.28 * z.s AS yhat_lower,
           CASE WHEN p.balance < z.m - 1.28 * z.s OR abs((p.balance - z.m) / z.s) > 2 THEN 'CRITICAL_EWS'
                WHEN abs((p.balance - z.m) / z.s) > 1.5 THEN 'HIGH_VARIANCE' END AS anomaly_severity
    FROM population p JOIN zstats z USING (customer_id)
    WHERE z.s IS NOT NULL AND z.s > 0) WHERE anomaly_severity IS NOT NULL)
"""

# Line forecast of each segment's median balance, and the customer paths built on it.
_FORECAST = """,
summary AS (
  SELECT date, segment, median(balance) AS median_balance, avg(fhs) AS mean_fhs,
         100.0 * count(*) FILTER (WHERE fhs < 35) / count(*) AS pct_fhs_danger
  FROM population WHERE segment IS NOT NULL GROUP BY date, segment),
seg_idx AS (
  SELECT segment, date, median_balance AS y,
         row_number() OVER (PARTITION BY segment ORDER BY date) - 1 AS i FROM summary),
seg_fit AS (
  SELECT segment, count(*) AS n, coalesce(regr_slope(y, i), 0) AS b, avg(y) AS my, avg(i) AS mi,
         max(date) AS last_date FROM seg_idx GROUP BY segment HAVING count(*) >= 14),
seg_res AS (
  SELECT f.segment, sqrt(avg(power(x.y - ((f.my - f.b * f.mi) + f.b * x.i), 2))) AS r
  FROM seg_fit f JOIN seg_idx x USING (segment) GROUP BY f.segment),
seg_fc AS (
  SELECT f.segment, CAST(f.last_date + CAST(h AS INTEGER) + 1 AS DATE) AS date, CAST(h AS INTEGER) AS forecast_index,
         CAST(least(6, floor(h / 7) + 1) AS BIGINT) AS forecast_week,
         (f.my - f.b * f.mi) + f.b * (f.n + h) AS balance_pred,
         (f.my - f.b * f.mi) + f.b * (f.n + h) - 1.28 * r.r AS balance_lower,
         (f.my - f.b * f.mi) + f.b * (f.n + h) + 1.28 * r.r AS balance_upper,
         r.r AS residual_std, 'linear_trend' AS method
  FROM seg_fit f JOIN seg_res r USING (segment) CROSS JOIN range(0, 30) t(h)),
seg_median AS (
  SELECT segment, median(balance) AS med FROM population WHERE segment IS NOT NULL GROUP BY segment),
cust_last AS (
  SELECT customer_id, max(segment) AS segment, arg_max(balance, date) AS last_balance FROM population GROUP BY customer_id),
cust_naive AS (
  SELECT customer_id, avg(balance) AS naive_balance FROM (
    SELECT customer_id, balance, row_number() OVER (PARTITION BY customer_id ORDER BY date DESC) AS rn FROM population)
  WHERE rn <= 7 GROUP BY customer_id),
forecasts AS (
  SELECT c.customer_id, s.date, c.segment,
         s.balance_pred + (c.last_balance - m.med) AS balance_pred,
         s.balance_upper + (c.last_balance - m.med) AS balance_upper,
         s.balance_lower + (c.last_balance - m.med) AS balance_lower,
         n.naive_balance,
         0.9 * (s.balance_pred + (c.last_balance - m.med)) AS balance_stressed,
         s.balance_lower + (c.last_balance - m.med) < 0 AS ews_overdraft_flag,
         s.balance_pred + (c.last_balance - m.med) > 1.2 * c.last_balance AS ews_seasonal_spike
  FROM cust_last c JOIN seg_median m USING (segment) JOIN seg_fc s USING (segment)
  JOIN cust_naive n USING (customer_id)),
fhs_idx AS (
  SELECT customer_id, fhs AS y, date,
         row_number() OVER (PARTITION BY customer_id ORDER BY date) - 1 AS i FROM population),
fhs_fit AS (
  SELECT customer_id, count(*) AS n, coalesce(regr_slope(y, i), 0) AS b, avg(y) AS my, avg(i) AS mi,
         arg_max(y, date) AS fhs_last, max(date) AS last_date
  FROM fhs_idx GROUP BY customer_id),
fmeta AS (
  SELECT p.customer_id, p.segment,
         least(100.0, greatest(0.0, (f.my - f.b * f.mi) + f.b * (f.n - 1 + 14))) AS forecast_fhs_day14,
         least(100.0, greatest(0.0, (f.my - f.b * f.mi) + f.b * (f.n - 1 + 30))) AS forecast_fhs_day30,
         least(100.0, greatest(0.0, (f.my - f.b * f.mi) + f.b * (f.n - 1 + 30))) - f.fhs_last AS fhs_trend,
         CAST(coalesce(o.overdraft_days, 0) AS BIGINT) AS overdraft_days,
         o.min_forecast_balance,
         CAST(coalesce(a.n_anomalies, 0) AS BIGINT) AS n_anomalies
  FROM profiles p JOIN fhs_fit f USING (customer_id)
  LEFT JOIN (SELECT customer_id, count(*) FILTER (WHERE balance_lower < 0) AS overdraft_days,
                    min(balance_pred) AS min_forecast_balance FROM forecasts GROUP BY customer_id) o USING (customer_id)
  LEFT JOIN (SELECT customer_id, count(*) AS n_anomalies FROM anomalies GROUP BY customer_id) a USING (customer_id))
"""


def _with(*parts: str) -> str:
    return "WITH " + "".join(parts)


# Panel and population ---------------------------------------------------------------

DAILY_BALANCE_PANEL = _with(_BASE) + """
SELECT customer_id, date, segment, CAST(in_c AS DOUBLE) / 100 AS inflow,
       CAST(out_c AS DOUBLE) / 100 AS outflow, CAST(bal_c AS DOUBLE) / 100 AS balance
FROM panel_c"""

TXN_QUARANTINE = _with(_BASE) + """
SELECT * FROM (
  SELECT r.txn_id, r.customer_id, r.ts, r.booked_at, r.amount_cents,
         CASE WHEN r.customer_id IS NULL THEN 'missing_customer'
              WHEN r.ts IS NULL THEN 'missing_ts'
              WHEN r.amount_cents IS NULL THEN 'missing_amount'
              WHEN r.customer_id NOT IN (SELECT customer_id FROM accounts) THEN 'unknown_customer'
              WHEN CAST(r.ts AS DATE) < DATE '2026-03-02' THEN 'before_span'
              WHEN CAST(r.ts AS DATE) > DATE '2026-05-30' THEN 'after_span' END AS reason
  FROM recs r) WHERE reason IS NOT NULL"""

POPULATION_BUILD = _with(_BASE) + "\nSELECT * FROM population"

CUSTOMER_PROFILES = _with(_BASE) + "\nSELECT * FROM profiles"

SEGMENT_DAILY_SUMMARY = _with(_BASE, _FORECAST) + "\nSELECT * FROM summary"

CUSTOMER_FEATURES = _with(_BASE) + """
SELECT customer_id, avg(balance) AS bal_mean, coalesce(stddev_samp(balance), 0) AS bal_std,
       min(balance) AS bal_min, max(balance) AS bal_max, arg_max(balance, date) AS bal_last,
       coalesce(regr_slope(balance, i), 0) AS bal_trend,
       avg(fhs) AS fhs_mean, coalesce(stddev_samp(fhs), 0) AS fhs_std, arg_max(fhs, date) AS fhs_last,
       avg(liquidity_runway) AS runway_mean, arg_max(liquidity_runway, date) AS runway_last,
       avg(spend_velocity_ratio) AS vel_mean, max(spend_velocity_ratio) AS vel_max,
       max(segment) AS segment,
       CASE WHEN avg(balance) = 0 THEN 0.0 ELSE coalesce(stddev_samp(balance), 0) / abs(avg(balance)) END AS bal_cv
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY date) - 1 AS i FROM population)
GROUP BY customer_id"""

LATEST_SNAPSHOT = _with(_BASE) + """
SELECT customer_id, date, segment, balance, fhs, liquidity_runway, spend_velocity_ratio FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY date DESC) AS rn FROM population) WHERE rn = 1"""

# Anomalies ----------------------------------------------------------------------------

ZSCORE_ANOMALIES = _with(_BASE) + "\nSELECT * FROM anomalies"

EWS_CONSOLE = _with(_BASE) + """
SELECT 'P1' AS priority, a.customer_id, a.date, coalesce(d.label, a.segment) AS segment_label,
       strftime(a.date, '%d %b %Y') AS display_date,
       greatest(round_even(a.yhat_lower - a.actual_balance, 0), 0.0) AS breach,
       coalesce(d.action, 'Monitor') AS action
FROM anomalies a LEFT JOIN segment_dim d ON d.segment = a.segment
WHERE a.anomaly_severity = 'CRITICAL_EWS'
ORDER BY breach DESC, a.customer_id, a.date LIMIT 10"""

CRITICAL_ANOMALIES = _with(_BASE) + """
SELECT a.customer_id, a.date, a.segment, a.actual_balance, a.yhat_lower,
       a.yhat_lower - a.actual_balance AS breach, p.risk_tier
FROM anomalies a LEFT JOIN profiles p USING (customer_id)
WHERE a.anomaly_severity = 'CRITICAL_EWS'
ORDER BY breach DESC, a.customer_id, a.date LIMIT 20"""

ANOMALY_COUNTS = _with(_BASE) + """
SELECT anomaly_severity, 'SEGMENT' AS segment_scope, segment, CAST(count(*) AS BIGINT) AS n
FROM anomalies GROUP BY anomaly_severity, segment
UNION ALL
SELECT anomaly_severity, 'ALL', NULL, CAST(count(*) AS BIGINT) FROM anomalies GROUP BY anomaly_severity"""

BREACH_STATS = _with(_BASE) + """
SELECT segment, CAST(count(*) AS BIGINT) AS n, avg(yhat_lower - actual_balance) AS mean_breach,
       max(yhat_lower - actual_balance) AS max_breach, min(actual_balance) AS min_actual,
       max(actual_balance) AS max_actual, min(yhat) AS min_expected, max(yhat) AS max_expected
FROM anomalies WHERE segment IS NOT NULL GROUP BY segment"""

RECENT_ANOMALIES = _with(_BASE) + """
SELECT customer_id, date, strftime(date, '%d %b') AS display_date,
       round_even(actual_balance, 0) AS actual_rounded, round_even(yhat, 0) AS expected_rounded, anomaly_severity
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY date DESC) AS rn FROM anomalies)
WHERE rn <= 5"""

ANOMALY_MARKERS = _with(_BASE) + """
SELECT customer_id, date, anomaly_severity, round_even(actual_balance, 0) AS balance_rounded
FROM anomalies WHERE customer_id = 'CB0000000007'"""

TRAILING_ANOMALIES = _with(_BASE) + """,
tail AS (
  SELECT customer_id, avg(balance) AS m, stddev_samp(balance) AS s, count(*) AS k FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY date DESC) AS rn
    FROM population WHERE date <= DATE '2026-04-30') WHERE rn <= 7 GROUP BY customer_id)
SELECT p.customer_id, p.date, p.segment, p.balance AS actual_balance, t.m AS yhat, t.m - 1.28 * t.s AS yhat_lower,
       CASE WHEN p.balance < t.m - 1.28 * t.s THEN 'CRITICAL_EWS'
            WHEN abs(p.balance - t.m) > 2 * t.s THEN 'HIGH_VARIANCE' ELSE 'NORMAL' END AS anomaly_severity
FROM population p JOIN tail t USING (customer_id)
WHERE t.k >= 2 AND p.date BETWEEN DATE '2026-05-01' AND DATE '2026-05-30'"""

# Views --------------------------------------------------------------------------------

CUSTOMER_BALANCE_TREND = _with(_BASE) + """
SELECT date, balance, fhs, liquidity_runway, spend_velocity_ratio FROM population
WHERE customer_id = 'CB0000000007' ORDER BY date"""

SEGMENT_CUSTOMERS = _with(_BASE) + "\nSELECT customer_id FROM profiles WHERE segment = 'gig_worker'"

SEGMENT_FILTER = _with(_BASE) + "\nSELECT * FROM population WHERE segment IN ('gig_worker', 'sme_distressed')"

EXPOSURE_BAND_DAILY = _with(_BASE) + """
SELECT customer_id, date, fhs, CASE WHEN fhs < 35 THEN 'RED' WHEN fhs < 60 THEN 'AMBER' ELSE 'GREEN' END AS band
FROM population"""

SEGMENT_ENRICHMENT = _with(_BASE) + """
SELECT p.customer_id, p.segment, p.risk_tier, coalesce(d.label, p.segment) AS label, d.opportunity,
       coalesce(d.action, 'Monitor') AS action
FROM profiles p LEFT JOIN segment_dim d ON d.segment = p.segment"""

HIGH_VELOCITY_CUSTOMERS = _with(_BASE) + """
SELECT customer_id, date, segment, spend_velocity_ratio, balance, fhs FROM population
WHERE spend_velocity_ratio > 1.3 ORDER BY spend_velocity_ratio DESC, customer_id, date LIMIT 50"""

SEGMENT_RISK_SUMMARY = _with(_BASE) + """
SELECT segment, CAST(count(*) AS BIGINT) AS customer_count, avg(avg_fhs) AS avg_des,
       CAST(count(*) FILTER (WHERE risk_tier = 'High') AS BIGINT) AS high_risk_count,
       CAST(count(*) FILTER (WHERE risk_tier = 'Low') AS BIGINT) AS low_risk_count
FROM profiles GROUP BY segment"""

REVENUE_OPPORTUNITIES = _with(_BASE) + """
SELECT p.segment, CAST(count(*) AS BIGINT) AS customer_count, avg(100.0 * green_days / n_days) AS green_pct,
       any_value(d.opportunity) AS opportunity
FROM profiles p LEFT JOIN segment_dim d ON d.segment = p.segment
WHERE p.segment IS NOT NULL GROUP BY p.segment"""

# Forecasts ------------------------------------------------------------------------------

SEGMENT_LINEAR_FORECAST = _with(_BASE, _FORECAST) + "\nSELECT * FROM seg_fc"

SEGMENT_NAIVE_BASELINE = _with(_BASE, _FORECAST) + """,
naive AS (
  SELECT segment, avg(median_balance) AS naive_balance FROM (
    SELECT *, row_number() OVER (PARTITION BY segment ORDER BY date DESC) AS rn FROM summary)
  WHERE rn <= 7 GROUP BY segment)
SELECT s.segment, s.date, n.naive_balance FROM seg_fc s JOIN naive n USING (segment)"""

CUSTOMER_FORECAST_LINEAR = _with(_BASE, _FORECAST) + "\nSELECT * FROM forecasts"

FORECAST_META_BUILD = _with(_BASE, _FORECAST) + "\nSELECT * FROM fmeta"

CUSTOMERS_AT_RISK = _with(_BASE, _FORECAST) + """
SELECT customer_id, segment, overdraft_days, min_forecast_balance FROM fmeta
WHERE overdraft_days > 0 ORDER BY overdraft_days DESC, customer_id"""

OVERDRAFT_ZONE = _with(_BASE, _FORECAST) + """
SELECT customer_id, date, balance_lower, balance_lower AS depth FROM forecasts WHERE balance_lower < 0"""

FORECAST_AT_DAY = _with(_BASE, _FORECAST) + """
SELECT p.customer_id, coalesce(f.balance_pred, 0.0) AS balance_day_n
FROM profiles p LEFT JOIN (
  SELECT customer_id, balance_pred FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY date) AS rn FROM forecasts) WHERE rn = 14) f
USING (customer_id)"""

STRESS_BREACH = _with(_BASE, _FORECAST) + """
SELECT f.customer_id, s.scenario_id, s.spend_amount, min(f.balance_stressed - s.spend_amount) AS min_stressed_after,
       min(f.balance_stressed - s.spend_amount) < 0 AS breach
FROM forecasts f CROSS JOIN scenarios s GROUP BY f.customer_id, s.scenario_id, s.spend_amount"""

DRIFT_FORECAST = _with(_BASE) + """,
idx AS (SELECT customer_id, date, balance AS y,
               row_number() OVER (PARTITION BY customer_id ORDER BY date) - 1 AS i FROM population),
fit AS (SELECT customer_id, coalesce(regr_slope(y, i), 0) AS b, avg(y) AS my, avg(i) AS mi,
               arg_max(y, date) AS last, max(date) AS last_date FROM idx GROUP BY customer_id),
res AS (SELECT f.customer_id, sqrt(avg(power(x.y - ((f.my - f.b * f.mi) + f.b * x.i), 2))) AS r
        FROM fit f JOIN idx x USING (customer_id) GROUP BY f.customer_id)
SELECT f.customer_id, CAST(f.last_date + CAST(i AS INTEGER) + 1 AS DATE) AS date,
       f.last + f.b * i AS balance_pred, f.last + f.b * i - 1.28 * r.r AS balance_lower,
       f.last + f.b * i + 1.28 * r.r AS balance_upper
FROM fit f JOIN res r USING (customer_id) CROSS JOIN range(0, 30) t(i)"""

TOP_OVERDRAFT_FLAGS = _with(_BASE, _FORECAST) + """
SELECT c.customer_id, c.segment, c.flagged_days, coalesce(d.label, c.segment) AS label,
       coalesce(d.action, 'Monitor') AS action
FROM (SELECT customer_id, max(segment) AS segment, CAST(count(*) AS BIGINT) AS flagged_days FROM forecasts
      WHERE ews_overdraft_flag GROUP BY customer_id) c
LEFT JOIN segment_dim d ON d.segment = c.segment
ORDER BY c.flagged_days DESC, c.customer_id LIMIT 8"""

TOP_SPIKE_FLAGS = _with(_BASE, _FORECAST) + """
SELECT c.customer_id, c.segment, c.spike_days, coalesce(d.label, c.segment) AS label
FROM (SELECT customer_id, max(segment) AS segment, CAST(count(*) AS BIGINT) AS spike_days FROM forecasts
      WHERE ews_seasonal_spike GROUP BY customer_id) c
LEFT JOIN segment_dim d ON d.segment = c.segment
ORDER BY c.spike_days DESC, c.customer_id LIMIT 8"""

ACTIVE_ALERTS = _with(_BASE, _FORECAST) + """
SELECT c.customer_id, c.segment, c.overdraft_days > 0 AS any_overdraft, c.spike_days > 0 AS any_spike,
       c.overdraft_days, c.spike_days, coalesce(d.action, 'Contact customer') AS action
FROM (SELECT customer_id, max(segment) AS segment,
             CAST(count(*) FILTER (WHERE ews_overdraft_flag) AS BIGINT) AS overdraft_days,
             CAST(count(*) FILTER (WHERE ews_seasonal_spike) AS BIGINT) AS spike_days
      FROM forecasts GROUP BY customer_id) c
LEFT JOIN segment_dim d ON d.segment = c.segment"""

SEGMENT_FORECAST_ROLLUP = _with(_BASE, _FORECAST) + """
SELECT segment, date, CAST(count(*) AS BIGINT) AS n_customers, quantile_cont(balance_pred, 0.5) AS median_pred,
       quantile_cont(balance_pred, 0.25) AS p25_pred, quantile_cont(balance_pred, 0.75) AS p75_pred,
       quantile_cont(naive_balance, 0.5) AS median_naive,
       quantile_cont(balance_pred, 0.5) - quantile_cont(naive_balance, 0.5) AS divergence
FROM forecasts GROUP BY segment, date"""

SEGMENT_EXPOSURE = _with(_BASE, _FORECAST) + """,
scored AS (
  SELECT f.segment, f.date, f.balance_lower, f.balance_pred, datediff('day', l.last_date, f.date) - 1 AS h,
         least(100.0, greatest(0.0, (l.my - l.b * l.mi) + l.b * (l.n - 1 + datediff('day', l.last_date, f.date)))) AS score
  FROM forecasts f JOIN fhs_fit l USING (customer_id))
SELECT segment, date, CAST(least(6, floor(min(h) / 7) + 1) AS BIGINT) AS forecast_week,
       100.0 * count(*) FILTER (WHERE balance_lower < 0) / count(*) AS liquidity_exposure_pct,
       100.0 * count(*) FILTER (WHERE balance_lower - 0.10 * abs(balance_pred) < 0) / count(*) AS stress_exposure_pct,
       median(score) AS median_fhs
FROM scored GROUP BY segment, date"""

# Profiles ---------------------------------------------------------------------------------

_LONG = """,
long AS (
  SELECT g.segment, m.measure, m.value FROM (
    SELECT segment, unnest([{'measure': 'balance', 'value': balance},
                            {'measure': 'fhs', 'value': fhs},
                            {'measure': 'liquidity_runway', 'value': liquidity_runway},
                            {'measure': 'spend_velocity_ratio', 'value': spend_velocity_ratio}]) AS m
    FROM population) t(segment, m)
  CROSS JOIN LATERAL (SELECT segment WHERE segment IS NOT NULL UNION ALL SELECT '*') g(segment))
"""

DESCRIBE_BY_SEGMENT = _with(_BASE, _LONG) + """
SELECT segment, measure, CAST(count(value) AS BIGINT) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM long GROUP BY segment, measure"""

BOX_STATS = _with(_BASE) + """,
q AS (SELECT segment, quantile_cont(balance, 0.25) AS q1, quantile_cont(balance, 0.5) AS median,
             quantile_cont(balance, 0.75) AS q3 FROM population WHERE segment IS NOT NULL GROUP BY segment)
SELECT q.segment, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       min(p.balance) FILTER (WHERE p.balance >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(p.balance) FILTER (WHERE p.balance <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       CAST(count(*) FILTER (WHERE p.balance < q.q1 - 1.5 * (q.q3 - q.q1)
                            OR p.balance > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT) AS n_outliers
FROM q JOIN population p USING (segment) GROUP BY q.segment, q.q1, q.median, q.q3"""

FHS_HISTOGRAM = _with(_BASE) + """,
r AS (SELECT min(fhs) AS lo, max(fhs) AS hi FROM population WHERE fhs IS NOT NULL),
b AS (SELECT CASE WHEN r.hi = r.lo THEN 1 ELSE least(CAST(floor((p.fhs - r.lo) / ((r.hi - r.lo) / 50)) AS INTEGER) + 1, 50) END AS bin,
             count(*) AS n
      FROM population p CROSS JOIN r WHERE p.fhs IS NOT NULL GROUP BY 1),
g AS (SELECT CAST(k AS INTEGER) AS bin, r.lo + (k - 1) * ((r.hi - r.lo) / 50) AS bin_low,
             r.lo + k * ((r.hi - r.lo) / 50) AS bin_high
      FROM r CROSS JOIN range(1, 51) t(k) WHERE r.lo IS NOT NULL)
SELECT g.bin, g.bin_low, g.bin_high, CAST(coalesce(b.n, 0) AS BIGINT) AS n,
       CASE WHEN g.bin_high <= 30 THEN 'danger' WHEN g.bin_low >= 70 THEN 'healthy' ELSE 'watch' END AS zone
FROM g LEFT JOIN b USING (bin)"""

FHS_DENSITY = _with(_BASE) + """,
r AS (SELECT min(fhs) AS lo, max(fhs) AS hi FROM population WHERE fhs IS NOT NULL),
s AS (SELECT segment, count(*) AS n, stddev_samp(fhs) AS sd FROM population
      WHERE fhs IS NOT NULL AND segment IS NOT NULL GROUP BY segment HAVING stddev_samp(fhs) > 0),
g AS (SELECT CAST(j AS INTEGER) AS j, r.lo + j * (r.hi - r.lo) / 99 AS x FROM r CROSS JOIN range(0, 100) t(j))
SELECT s.segment, g.j, g.x,
       sum(exp(-power(g.x - p.fhs, 2) / (2 * power(s.sd * power(s.n, -0.2), 2))))
         / (any_value(s.n) * any_value(s.sd * power(s.n, -0.2)) * sqrt(2 * pi())) AS density
FROM s JOIN population p USING (segment) CROSS JOIN g
WHERE p.fhs IS NOT NULL GROUP BY s.segment, g.j, g.x"""

CALENDAR_PROFILE = _with(_BASE) + """
SELECT segment, 'day_of_month' AS unit, CAST(day(date) AS INTEGER) AS period, avg(balance) AS mean_balance,
       CAST(count(*) AS BIGINT) AS n
FROM population WHERE segment IS NOT NULL GROUP BY 1, 2, 3
UNION ALL
SELECT segment, 'weekday', CAST(isodow(date) - 1 AS INTEGER), avg(balance), CAST(count(*) AS BIGINT)
FROM population WHERE segment IS NOT NULL GROUP BY 1, 2, 3"""

RISK_TIER_MIX = _with(_BASE) + """,
t AS (SELECT segment, count(*) AS total FROM profiles WHERE segment IS NOT NULL GROUP BY segment),
g AS (SELECT t.segment, t.total, tier.risk_tier FROM t CROSS JOIN (VALUES ('High'), ('Medium'), ('Low')) tier(risk_tier)),
c AS (SELECT segment, risk_tier, count(*) AS n FROM profiles WHERE segment IS NOT NULL GROUP BY 1, 2),
m AS (SELECT g.segment, g.risk_tier, CAST(coalesce(c.n, 0) AS BIGINT) AS n, 100.0 * coalesce(c.n, 0) / g.total AS pct
      FROM g LEFT JOIN c USING (segment, risk_tier))
SELECT m.*, (SELECT h.pct > 30 FROM m h WHERE h.segment = m.segment AND h.risk_tier = 'High') AS high_heavy FROM m"""

DATASET_OVERVIEW = _with(_BASE) + """
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT customer_id) AS BIGINT) AS n_customers,
       CAST(count(DISTINCT segment) AS BIGINT) AS n_segments, CAST(count(DISTINCT date) AS BIGINT) AS n_days
FROM population"""

FEED_PROFILE = """
SELECT column_name, position, data_type, non_null, row_count FROM (
  SELECT unnest([
    {'column_name': 'txn_id', 'position': 1, 'data_type': 'bigint', 'non_null': count(txn_id)},
    {'column_name': 'customer_id', 'position': 2, 'data_type': 'string', 'non_null': count(customer_id)},
    {'column_name': 'ts', 'position': 3, 'data_type': 'timestamp', 'non_null': count(ts)},
    {'column_name': 'booked_at', 'position': 4, 'data_type': 'timestamp', 'non_null': count(booked_at)},
    {'column_name': 'amount_cents', 'position': 5, 'data_type': 'bigint', 'non_null': count(amount_cents)},
    {'column_name': 'channel', 'position': 6, 'data_type': 'string', 'non_null': count(channel)},
    {'column_name': 'description', 'position': 7, 'data_type': 'string', 'non_null': count(description)}
  ], recursive := true), CAST(count(*) AS BIGINT) AS row_count
  FROM txns)"""

SAMPLE_ROWS = _with(_BASE) + """
SELECT customer_id, date, segment, balance, fhs, liquidity_runway, spend_velocity_ratio FROM population
ORDER BY md5('42:' || customer_id || ':' || strftime(date, '%Y-%m-%d')) LIMIT 5000"""

# Segment views of the horizon ----------------------------------------------------------------

_NAIVE = """,
naive AS (
  SELECT s.segment, s.date, n.naive_balance FROM seg_fc s JOIN (
    SELECT segment, avg(median_balance) AS naive_balance FROM (
      SELECT *, row_number() OVER (PARTITION BY segment ORDER BY date DESC) AS rn FROM summary)
    WHERE rn <= 7 GROUP BY segment) n USING (segment)),
exposure AS (
  SELECT segment, date, CAST(least(6, floor(min(h) / 7) + 1) AS BIGINT) AS forecast_week,
         100.0 * count(*) FILTER (WHERE balance_lower < 0) / count(*) AS liquidity_exposure_pct,
         100.0 * count(*) FILTER (WHERE balance_lower - 0.10 * abs(balance_pred) < 0) / count(*) AS stress_exposure_pct,
         median(score) AS median_fhs
  FROM (SELECT f.segment, f.date, f.balance_lower, f.balance_pred, datediff('day', l.last_date, f.date) - 1 AS h,
               least(100.0, greatest(0.0, (l.my - l.b * l.mi) + l.b * (l.n - 1 + datediff('day', l.last_date, f.date)))) AS score
        FROM forecasts f JOIN fhs_fit l USING (customer_id)) GROUP BY segment, date),
by_week AS (
  SELECT segment, forecast_week, avg(liquidity_exposure_pct) AS avg_exposure,
         avg(stress_exposure_pct) AS avg_stress_exposure, avg(median_fhs) AS avg_des
  FROM exposure GROUP BY segment, forecast_week)
"""

SEGMENT_EXPOSURE_BY_WEEK = _with(_BASE, _FORECAST, _NAIVE) + "\nSELECT * FROM by_week"

EXPOSURE_HEATMAP = _with(_BASE, _FORECAST, _NAIVE) + """
SELECT d.segment, d.position, w.forecast_week, coalesce(b.avg_exposure, 0.0) AS exposure,
       coalesce(b.avg_des, 50.0) AS des
FROM segment_dim d CROSS JOIN (SELECT DISTINCT forecast_week FROM by_week) w
LEFT JOIN by_week b ON b.segment = d.segment AND b.forecast_week = w.forecast_week"""

SEGMENT_DEEP_DIVE = _with(_BASE, _FORECAST, _NAIVE) + """
SELECT m.segment, CAST(count(*) AS BIGINT) AS customer_count, avg(forecast_fhs_day14) AS mean_fhs_day14,
       avg(forecast_fhs_day30) AS mean_fhs_day30, avg(fhs_trend) AS mean_fhs_trend,
       avg(overdraft_days) AS mean_overdraft_days,
       any_value(e.mean_exposure) AS mean_exposure, any_value(e.mean_stress_exposure) AS mean_stress_exposure,
       any_value(e.mean_median_fhs) AS mean_median_fhs
FROM fmeta m LEFT JOIN (
  SELECT segment, avg(liquidity_exposure_pct) AS mean_exposure, avg(stress_exposure_pct) AS mean_stress_exposure,
         avg(median_fhs) AS mean_median_fhs FROM exposure GROUP BY segment) e USING (segment)
WHERE m.segment IS NOT NULL GROUP BY m.segment"""

MARKET_DIVERGENCE = _with(_BASE, _FORECAST, _NAIVE) + """,
d AS (SELECT s.segment, s.date, s.balance_pred - n.naive_balance AS div,
             row_number() OVER (PARTITION BY s.segment ORDER BY s.date) AS rn
      FROM seg_fc s JOIN naive n USING (segment, date)),
a AS (SELECT segment, CAST(count(*) AS BIGINT) AS n_days, avg(div) AS mean_divergence,
             max(CASE WHEN rn = 15 THEN date END) AS anchor FROM d GROUP BY segment)
SELECT segment, n_days, mean_divergence,
       CASE WHEN mean_divergence > 0 THEN 'above' WHEN mean_divergence < 0 THEN 'below' ELSE 'flat' END AS direction,
       abs(mean_divergence) > 50 AS alert, abs(mean_divergence) > 100 AND n_days > 14 AS annotate,
       CASE WHEN abs(mean_divergence) > 100 AND n_days > 14 THEN anchor END AS anchor_date
FROM a"""

FORECAST_VS_NAIVE_RMSE = _with(_BASE, _FORECAST, _NAIVE) + """
SELECT s.segment, CAST(count(*) AS BIGINT) AS n_days, sqrt(avg(power(s.balance_pred - n.naive_balance, 2))) AS rmse
FROM seg_fc s JOIN naive n USING (segment, date) GROUP BY s.segment"""

SEGMENT_TIMELINE = _with(_BASE, _FORECAST, _NAIVE) + """
SELECT t.*, st.forecast_start FROM (
  SELECT segment, date, 'history' AS kind, median_balance AS value, CAST(NULL AS DOUBLE) AS lower,
         CAST(NULL AS DOUBLE) AS upper, CAST(NULL AS DOUBLE) AS naive, CAST(NULL AS DOUBLE) AS stressed
  FROM summary
  UNION ALL
  SELECT s.segment, s.date, 'forecast', s.balance_pred, s.balance_lower, s.balance_upper, n.naive_balance,
         0.9 * s.balance_pred
  FROM seg_fc s LEFT JOIN naive n USING (segment, date)) t
LEFT JOIN (SELECT segment, min(date) AS forecast_start FROM seg_fc GROUP BY segment) st USING (segment)"""

CUSTOMER_TIMELINE = _with(_BASE, _FORECAST) + """
SELECT p.customer_id, p.date, 'actual' AS kind, p.balance AS value, CAST(NULL AS DOUBLE) AS lower,
       CAST(NULL AS DOUBLE) AS upper, a.anomaly_severity
FROM population p LEFT JOIN anomalies a USING (customer_id, date)
UNION ALL
SELECT customer_id, date, 'forecast', balance_pred, balance_lower, balance_upper, NULL FROM forecasts"""


# Correlations ------------------------------------------------------------------------------

CORRELATION_MATRIX = _with(_BASE) + """
SELECT x, y, r FROM (
  SELECT unnest([
""" + ",\n".join(
    "    {'x': '%s', 'y': '%s', 'r': %s}" % (
        a, b, ("CASE WHEN stddev_pop(%s) > 0 THEN 1.0 END" % a) if a == b else
        ("CASE WHEN stddev_pop(%s) > 0 AND stddev_pop(%s) > 0 THEN corr(%s, %s) END" % (a, b, a, b)))
    for a in ("balance", "fhs", "liquidity_runway", "spend_velocity_ratio")
    for b in ("balance", "fhs", "liquidity_runway", "spend_velocity_ratio")) + """
  ], recursive := true) FROM population)"""

FEATURE_TARGET_CORRELATION = _with(_BASE) + """,
feat AS (
  SELECT customer_id, avg(balance) AS bal_mean, coalesce(stddev_samp(balance), 0) AS bal_std,
         min(balance) AS bal_min, max(balance) AS bal_max, coalesce(regr_slope(balance, i), 0) AS bal_trend,
         CASE WHEN avg(balance) = 0 THEN 0.0 ELSE coalesce(stddev_samp(balance), 0) / abs(avg(balance)) END AS bal_cv,
         avg(fhs) AS fhs_mean, coalesce(stddev_samp(fhs), 0) AS fhs_std, avg(liquidity_runway) AS runway_mean,
         avg(spend_velocity_ratio) AS vel_mean, max(spend_velocity_ratio) AS vel_max
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY date) - 1 AS i FROM population)
  GROUP BY customer_id),
enc AS (
  SELECT f.*, CASE p.risk_tier WHEN 'Low' THEN 0.0 WHEN 'Medium' THEN 1.0 WHEN 'High' THEN 2.0 END AS code
  FROM feat f JOIN profiles p USING (customer_id)),
r AS (
  SELECT unnest([
""" + ",\n".join(
    "    {'feature': '%s', 'r': CASE WHEN stddev_pop(%s) > 0 AND stddev_pop(code) > 0 THEN corr(%s, code) END}" % (f, f, f)
    for f in ("bal_mean", "bal_std", "bal_min", "bal_max", "bal_trend", "bal_cv", "fhs_mean", "fhs_std",
              "runway_mean", "vel_mean", "vel_max")) + """
  ], recursive := true) FROM enc)
SELECT feature, r, abs(r) AS abs_r,
       CAST(row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, feature) AS INTEGER) AS rank FROM r"""

# Streams (their final state after the whole feed) ------------------------------------------

STREAM_DAILY_BALANCES = _with(_BASE) + """
SELECT f.customer_id, f.d AS date, CAST(f.in_c - f.out_c AS DOUBLE) / 100 AS day_net,
       CAST(f.n_txns AS BIGINT) AS txn_count, CAST(p.bal_c AS DOUBLE) / 100 AS balance
FROM flows f JOIN panel_c p ON p.customer_id = f.customer_id AND p.date = f.d"""

STREAM_OVERDRAFT_ALERTS = _with(_BASE) + """
SELECT customer_id, max(segment) AS segment, min(date) AS first_overdraft_date,
       CAST(arg_min(bal_c, date) AS DOUBLE) / 100 AS balance_at_alert, CAST(count(*) AS BIGINT) AS days_below_zero
FROM panel_c WHERE bal_c < 0 GROUP BY customer_id"""

STREAM_SEGMENT_FLOWS = _with(_BASE) + """
SELECT lower(trim(a.segment)) AS segment, f.d AS date, CAST(sum(f.in_c) AS DOUBLE) / 100 AS inflow,
       CAST(sum(f.out_c) AS DOUBLE) / 100 AS outflow, CAST(sum(f.n_txns) AS BIGINT) AS n_txns,
       CAST(count(*) AS BIGINT) AS n_customers
FROM flows f JOIN accounts a USING (customer_id) GROUP BY 1, 2"""

# Tiers, scenarios and headline figures ------------------------------------------------------

_TIER_PAIRS = """,
pairs AS (
  SELECT p.risk_tier AS actual,
         CASE WHEN m.forecast_fhs_day30 < 35 THEN 'High' WHEN m.forecast_fhs_day30 < 60 THEN 'Medium'
              ELSE 'Low' END AS predicted
  FROM profiles p JOIN fmeta m USING (customer_id))
"""

TIER_MIGRATION_MATRIX = _with(_BASE, _FORECAST, _TIER_PAIRS) + """
SELECT a.t AS actual, b.t AS predicted, CAST(count(p.actual) AS BIGINT) AS n
FROM (VALUES ('High'), ('Medium'), ('Low')) a(t) CROSS JOIN (VALUES ('High'), ('Medium'), ('Low')) b(t)
LEFT JOIN pairs p ON p.actual = a.t AND p.predicted = b.t GROUP BY a.t, b.t"""

SPEND_SCENARIO = _with(_BASE, _FORECAST) + """
SELECT f.customer_id, f.date, s.scenario_id, f.balance_pred - s.spend_amount AS balance_pred,
       f.balance_upper - s.spend_amount AS balance_upper, f.balance_lower - s.spend_amount AS balance_lower,
       f.naive_balance - s.spend_amount AS naive_balance, f.balance_stressed - s.spend_amount AS balance_stressed
FROM forecasts f CROSS JOIN scenarios s"""

SCENARIO_BREACH_RATES = _with(_BASE, _FORECAST) + """,
b AS (SELECT f.customer_id, s.scenario_id, s.spend_amount, min(f.balance_stressed - s.spend_amount) < 0 AS breach
      FROM forecasts f CROSS JOIN scenarios s GROUP BY 1, 2, 3)
SELECT p.segment, b.scenario_id, b.spend_amount, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE b.breach) AS BIGINT) AS breaching,
       100.0 * count(*) FILTER (WHERE b.breach) / count(*) AS breach_pct
FROM b JOIN profiles p USING (customer_id) WHERE p.segment IS NOT NULL GROUP BY 1, 2, 3"""

PORTFOLIO_KPIS = _with(_BASE, _FORECAST) + """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM fmeta WHERE overdraft_days > 0) AS customers_at_risk,
       (SELECT CAST(count(*) AS BIGINT) FROM anomalies WHERE anomaly_severity = 'CRITICAL_EWS') AS critical_signals,
       (SELECT segment FROM fmeta WHERE segment IS NOT NULL GROUP BY segment
        ORDER BY avg(overdraft_days) DESC, segment LIMIT 1) AS riskiest_segment,
       (SELECT CAST(count(*) AS BIGINT) FROM profiles WHERE risk_tier = 'Low') AS upsell_ready"""

CUSTOMER_DETAIL = _with(_BASE, _FORECAST) + """,
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY date DESC) AS rn
                          FROM population) WHERE rn = 1)
SELECT l.customer_id, l.segment, p.risk_tier, d.opportunity, coalesce(l.balance, 0.0) AS balance,
       coalesce(l.fhs, 0.0) AS fhs, coalesce(l.liquidity_runway, 0.0) AS liquidity_runway,
       coalesce(l.spend_velocity_ratio, 1.0) AS spend_velocity_ratio,
       CASE WHEN coalesce(l.fhs, 0.0) < 35 THEN 'RED' WHEN coalesce(l.fhs, 0.0) < 60 THEN 'AMBER' ELSE 'GREEN' END AS band,
       CAST(coalesce(m.overdraft_days, 0) AS BIGINT) AS overdraft_days,
       coalesce(m.min_forecast_balance, 0.0) AS min_forecast_balance,
       coalesce(m.forecast_fhs_day14, 0.0) AS forecast_fhs_day14,
       coalesce(l.spend_velocity_ratio, 1.0) > 1.3 AS watch
FROM latest l LEFT JOIN profiles p USING (customer_id) LEFT JOIN fmeta m USING (customer_id)
LEFT JOIN segment_dim d ON d.segment = l.segment"""

_FEATURES = """,
feat AS (
  SELECT customer_id, max(segment) AS segment, avg(balance) AS bal_mean, coalesce(stddev_samp(balance), 0) AS bal_std,
         CASE WHEN avg(balance) = 0 THEN 0.0 ELSE coalesce(stddev_samp(balance), 0) / abs(avg(balance)) END AS bal_cv,
         avg(fhs) AS fhs_mean, avg(liquidity_runway) AS runway_mean, avg(spend_velocity_ratio) AS vel_mean
  FROM population GROUP BY customer_id),
scaled AS (
  SELECT customer_id, segment,
         CASE WHEN stddev_pop(bal_mean) OVER () > 0 THEN (bal_mean - avg(bal_mean) OVER ()) / stddev_pop(bal_mean) OVER () ELSE 0.0 END AS bal_mean,
         CASE WHEN stddev_pop(bal_std) OVER () > 0 THEN (bal_std - avg(bal_std) OVER ()) / stddev_pop(bal_std) OVER () ELSE 0.0 END AS bal_std,
         CASE WHEN stddev_pop(bal_cv) OVER () > 0 THEN (bal_cv - avg(bal_cv) OVER ()) / stddev_pop(bal_cv) OVER () ELSE 0.0 END AS bal_cv,
         CASE WHEN stddev_pop(fhs_mean) OVER () > 0 THEN (fhs_mean - avg(fhs_mean) OVER ()) / stddev_pop(fhs_mean) OVER () ELSE 0.0 END AS fhs_mean,
         CASE WHEN stddev_pop(runway_mean) OVER () > 0 THEN (runway_mean - avg(runway_mean) OVER ()) / stddev_pop(runway_mean) OVER () ELSE 0.0 END AS runway_mean,
         CASE WHEN stddev_pop(vel_mean) OVER () > 0 THEN (vel_mean - avg(vel_mean) OVER ()) / stddev_pop(vel_mean) OVER () ELSE 0.0 END AS vel_mean
  FROM feat)
"""

STANDARDIZE_FEATURES = _with(_BASE, _FEATURES) + """
SELECT customer_id, bal_mean, bal_std, bal_cv, fhs_mean, runway_mean, vel_mean FROM scaled"""

SEGMENT_SILHOUETTE = _with(_BASE, _FEATURES) + """,
pts AS (SELECT * FROM scaled WHERE segment IS NOT NULL),
d AS (SELECT a.customer_id, a.segment AS own, b.segment AS other,
             sum(sqrt(power(a.bal_mean - b.bal_mean, 2) + power(a.bal_std - b.bal_std, 2) + power(a.bal_cv - b.bal_cv, 2)
                 + power(a.fhs_mean - b.fhs_mean, 2) + power(a.runway_mean - b.runway_mean, 2)
                 + power(a.vel_mean - b.vel_mean, 2))) AS total,
             count(*) FILTER (WHERE a.customer_id <> b.customer_id) AS cnt
      FROM pts a CROSS JOIN pts b GROUP BY 1, 2, 3),
ab AS (SELECT customer_id, own,
              max(CASE WHEN own = other AND cnt > 0 THEN total / cnt END) AS a,
              min(CASE WHEN own <> other THEN total / cnt END) AS b
       FROM d GROUP BY 1, 2),
s AS (SELECT customer_id, own AS segment,
             CASE WHEN a IS NULL OR b IS NULL OR greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END AS s FROM ab)
SELECT segment, CAST(count(*) AS BIGINT) AS n, avg(s) AS silhouette FROM s GROUP BY segment
UNION ALL
SELECT '*', CAST(count(*) AS BIGINT), CASE WHEN count(DISTINCT segment) > 1 THEN avg(s) ELSE 0.0 END FROM s"""

FEATURES_WITH_PROFILE = _with(_BASE) + """,
feat AS (SELECT customer_id, max(segment) AS segment, avg(fhs) AS fhs_mean, avg(balance) AS bal_mean
         FROM population GROUP BY customer_id),
j AS (SELECT f.*, p.risk_tier FROM feat f LEFT JOIN profiles p USING (customer_id))
SELECT customer_id, segment, fhs_mean, bal_mean, risk_tier,
       CASE WHEN (SELECT bool_or(risk_tier IS NULL) FROM j)
            THEN CASE WHEN fhs_mean <= 30 THEN 'High' WHEN fhs_mean <= 70 THEN 'Medium' ELSE 'Low' END
            ELSE risk_tier END AS target
FROM j"""


# Earlier states and cash flow -------------------------------------------------------------

_LAST_WEEK = "txns AS (SELECT * FROM txns WHERE booked_at < TIMESTAMP '2026-05-24'), "

_UPTO = """(WITH population AS (SELECT * FROM whole WHERE date <= DATE '{day}')""" + _FORECAST + """
  SELECT DATE '{day}' AS cutoff, f.*, w.balance, c.last_balance
  FROM forecasts f JOIN whole w USING (customer_id, date) JOIN cust_last c USING (customer_id))"""

_OUTCOMES = _BASE + """,
whole AS (SELECT * FROM population), outcomes AS (
""" + " UNION ALL ".join(_UPTO.format(day=f"2026-04-{day}") for day in ("02", "09", "16", "23", "30")) + ")"

FORECAST_BACKTEST = _with(_OUTCOMES) + """
SELECT *, rmse < naive_rmse AS beats_naive FROM (
  SELECT cutoff, segment, count(*) AS n, sqrt(avg(power(balance - balance_pred, 2))) AS rmse,
         sqrt(avg(power(balance - naive_balance, 2))) AS naive_rmse,
         100.0 * count(*) FILTER (WHERE balance BETWEEN balance_lower AND balance_upper) / count(*) AS coverage_pct
  FROM outcomes GROUP BY cutoff, segment)"""

EARLY_WARNING_BACKTEST = _with(_OUTCOMES) + """,
customers AS (
  SELECT customer_id, segment, bool_or(ews_overdraft_flag) AS warned,
         min(date_diff('day', cutoff, date)) FILTER (WHERE balance < 0) AS lead
  FROM outcomes WHERE cutoff = DATE '2026-04-30' AND last_balance >= 0 GROUP BY customer_id, segment),
both_ways AS (SELECT * FROM customers UNION ALL SELECT customer_id, '*', warned, lead FROM customers)
SELECT *, n_hits / nullif(n_warned, 0) AS precision, n_hits / nullif(n_overdrawn, 0) AS recall FROM (
  SELECT segment, count(*) AS n_customers, count(*) FILTER (WHERE warned) AS n_warned, count(lead) AS n_overdrawn,
         count(lead) FILTER (WHERE warned) AS n_hits, avg(lead) FILTER (WHERE warned) AS mean_lead_days
  FROM both_ways GROUP BY segment)"""

POPULATION_REFRESH = "WITH before AS (WITH " + _LAST_WEEK + _BASE + """ SELECT * FROM panel_c), after AS (WITH """ + _BASE + """ SELECT * FROM panel_c)
SELECT a.customer_id, min(a.date) FILTER (WHERE moved) AS first_changed, count(*) FILTER (WHERE moved) AS changed_days,
       CAST(arg_max(b.bal_c, a.date) AS DOUBLE) / 100 AS balance_before, CAST(arg_max(a.bal_c, a.date) AS DOUBLE) / 100 AS balance_after
FROM (SELECT a.*, (a.in_c, a.out_c, a.bal_c) <> (b.in_c, b.out_c, b.bal_c) AS moved
      FROM after a JOIN before b USING (customer_id, date)) a JOIN before b USING (customer_id, date)
GROUP BY a.customer_id HAVING count(*) FILTER (WHERE moved) > 0"""

_WATCH = """SELECT p.customer_id, p.segment, p.risk_tier AS tier, coalesce(bool_or(f.ews_overdraft_flag), false) AS warned
  FROM profiles p LEFT JOIN forecasts f USING (customer_id) GROUP BY ALL"""

RISK_WATCH_CHANGES = ("WITH before AS (WITH " + _LAST_WEEK + _BASE.replace("2026-05-31", "2026-05-24").replace("2026-05-30", "2026-05-23")
                      + _FORECAST + _WATCH + "), after AS (WITH " + _BASE + _FORECAST + _WATCH + """)
SELECT customer_id, a.segment, b.tier AS tier_before, a.tier AS tier_after, b.warned AS warned_before, a.warned AS warned_after,
       CASE WHEN a.tier <> b.tier THEN CASE WHEN a.tier = 'High' OR b.tier = 'Low' THEN 'worse' ELSE 'better' END
            WHEN a.warned THEN 'worse' ELSE 'better' END AS change
FROM after a JOIN before b USING (customer_id) WHERE a.tier <> b.tier OR a.warned <> b.warned""")

_RECORDS = """,
records AS (
  SELECT t.txn_id, t.customer_id, CAST(t.ts AS DATE) AS date, t.amount_cents, t.channel FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY booked_at DESC) AS rn FROM txns) t
  JOIN accounts USING (customer_id)
  WHERE rn = 1 AND t.amount_cents IS NOT NULL AND CAST(t.ts AS DATE) BETWEEN DATE '2026-03-02' AND DATE '2026-05-30')"""

PAYDAY_GAPS = _with(_BASE, _RECORDS) + """,
paid AS (SELECT DISTINCT customer_id, date FROM records
         WHERE amount_cents > 0 AND regexp_matches(channel, '^\\s*payroll\\s*$', 'i')),
gaps AS (SELECT customer_id, date AS payday, lag(date) OVER (PARTITION BY customer_id ORDER BY date) AS previous_payday FROM paid)
SELECT g.customer_id, payday, p.segment, previous_payday, min(bal_c) / 100 AS lowest_balance,
       arg_min(p.date, (bal_c, p.date)) AS lowest_date, count(*) FILTER (WHERE bal_c < 0) AS days_below_zero,
       min(bal_c) BETWEEN -20000 AND -1 AS offer_buffer
FROM gaps g JOIN panel_c p ON p.customer_id = g.customer_id AND p.date >= previous_payday AND p.date < payday
GROUP BY ALL"""

OVERDRAFT_EPISODES = _with(_BASE, _RECORDS) + """,
runs AS (
  SELECT customer_id, segment, min(date) AS start_date, max(date) AS end_date, count(*) AS days, min(bal_c) AS low FROM (
    SELECT *, date - CAST(row_number() OVER (PARTITION BY customer_id ORDER BY date) AS INTEGER) AS island
    FROM panel_c WHERE bal_c < 0) GROUP BY customer_id, segment, island),
causes AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, date ORDER BY amount_cents, txn_id) AS place
                 FROM records WHERE amount_cents < 0) WHERE place = 1)
SELECT r.customer_id, start_date, end_date, r.segment, days, low / 100 AS lowest_balance, end_date = DATE '2026-05-30' AS ongoing,
       txn_id AS cause_txn_id, -amount_cents / 100 AS cause_amount, lower(trim(channel)) AS cause_channel
FROM runs r LEFT JOIN causes c ON c.customer_id = r.customer_id AND c.date = start_date"""

INCOME_SHOCK_STRESS = _with(_BASE) + """,
paths AS (
  SELECT s.shock_id, p.customer_id, e.bal_c / 100 + sum(p.in_c / 100 * (1 - income_cut) - p.out_c / 100 * (1 + spend_rise)) OVER w AS stressed,
         e.bal_c / 100 + sum((p.in_c - p.out_c) / 100) OVER w AS plain
  FROM panel_c p JOIN panel_c e ON e.customer_id = p.customer_id AND e.date = DATE '2026-05-30'
  JOIN income_shocks s ON s.segment = p.segment WHERE p.date > DATE '2026-04-30'
  WINDOW w AS (PARTITION BY s.shock_id, p.customer_id ORDER BY p.date)),
lows AS (SELECT shock_id, customer_id, min(stressed) AS low, min(plain) AS plain FROM paths GROUP BY ALL)
SELECT s.shock_id, s.scenario, s.segment, count(low) AS n_customers, count(*) FILTER (WHERE low < -0.0001) AS n_overdrawn,
       count(*) FILTER (WHERE low < -0.0001 AND plain >= -0.0001) AS n_new,
       coalesce(sum(-low) FILTER (WHERE low < -0.0001), 0) AS shortfall
FROM income_shocks s LEFT JOIN lows USING (shock_id) GROUP BY ALL"""

SAVINGS_OFFERS = _with(_BASE, _FORECAST) + """,
usual AS (SELECT customer_id, median(balance) AS usual_balance FROM population GROUP BY customer_id)
SELECT f.customer_id, f.segment, usual_balance, count(*) FILTER (WHERE balance_pred > 1.2 * usual_balance) AS spike_days,
       min(f.date) FILTER (WHERE balance_pred > 1.2 * usual_balance) AS first_spike, min(balance_lower) AS spare_amount, d.opportunity
FROM forecasts f JOIN usual USING (customer_id) LEFT JOIN segment_dim d ON d.segment = f.segment
WHERE usual_balance > 0 GROUP BY ALL HAVING spike_days > 0 AND spare_amount > 0"""


def all_queries() -> dict[str, str]:
    """Report name -> reference SQL."""
    return {
        "daily_balance_panel": DAILY_BALANCE_PANEL,
        "txn_quarantine": TXN_QUARANTINE,
        "population_build": POPULATION_BUILD,
        "customer_profiles": CUSTOMER_PROFILES,
        "segment_daily_summary": SEGMENT_DAILY_SUMMARY,
        "customer_features": CUSTOMER_FEATURES,
        "latest_snapshot": LATEST_SNAPSHOT,
        "zscore_anomalies": ZSCORE_ANOMALIES,
        "ews_console": EWS_CONSOLE,
        "critical_anomalies": CRITICAL_ANOMALIES,
        "anomaly_counts": ANOMALY_COUNTS,
        "breach_stats": BREACH_STATS,
        "recent_anomalies": RECENT_ANOMALIES,
        "anomaly_markers": ANOMALY_MARKERS,
        "trailing_anomalies": TRAILING_ANOMALIES,
        "customer_balance_trend": CUSTOMER_BALANCE_TREND,
        "segment_customers": SEGMENT_CUSTOMERS,
        "segment_filter": SEGMENT_FILTER,
        "exposure_band_daily": EXPOSURE_BAND_DAILY,
        "segment_enrichment": SEGMENT_ENRICHMENT,
        "high_velocity_customers": HIGH_VELOCITY_CUSTOMERS,
        "segment_risk_summary": SEGMENT_RISK_SUMMARY,
        "revenue_opportunities": REVENUE_OPPORTUNITIES,
        "segment_linear_forecast": SEGMENT_LINEAR_FORECAST,
        "segment_naive_baseline": SEGMENT_NAIVE_BASELINE,
        "customer_forecast_linear": CUSTOMER_FORECAST_LINEAR,
        "forecast_meta_build": FORECAST_META_BUILD,
        "customers_at_risk": CUSTOMERS_AT_RISK,
        "overdraft_zone": OVERDRAFT_ZONE,
        "forecast_at_day": FORECAST_AT_DAY,
        "stress_breach": STRESS_BREACH,
        "drift_forecast": DRIFT_FORECAST,
        "top_overdraft_flags": TOP_OVERDRAFT_FLAGS,
        "top_spike_flags": TOP_SPIKE_FLAGS,
        "active_alerts": ACTIVE_ALERTS,
        "segment_forecast_rollup": SEGMENT_FORECAST_ROLLUP,
        "segment_exposure": SEGMENT_EXPOSURE,
        "describe_by_segment": DESCRIBE_BY_SEGMENT,
        "box_stats": BOX_STATS,
        "fhs_histogram": FHS_HISTOGRAM,
        "fhs_density": FHS_DENSITY,
        "calendar_profile": CALENDAR_PROFILE,
        "risk_tier_mix": RISK_TIER_MIX,
        "dataset_overview": DATASET_OVERVIEW,
        "feed_profile": FEED_PROFILE,
        "sample_rows": SAMPLE_ROWS,
        "segment_exposure_by_week": SEGMENT_EXPOSURE_BY_WEEK,
        "exposure_heatmap": EXPOSURE_HEATMAP,
        "segment_deep_dive": SEGMENT_DEEP_DIVE,
        "market_divergence": MARKET_DIVERGENCE,
        "forecast_vs_naive_rmse": FORECAST_VS_NAIVE_RMSE,
        "segment_timeline": SEGMENT_TIMELINE,
        "customer_timeline": CUSTOMER_TIMELINE,
        "correlation_matrix": CORRELATION_MATRIX,
        "feature_target_correlation": FEATURE_TARGET_CORRELATION,
        "stream_daily_balances": STREAM_DAILY_BALANCES,
        "stream_overdraft_alerts": STREAM_OVERDRAFT_ALERTS,
        "stream_segment_flows": STREAM_SEGMENT_FLOWS,
        "tier_migration_matrix": TIER_MIGRATION_MATRIX,
        "spend_scenario": SPEND_SCENARIO,
        "scenario_breach_rates": SCENARIO_BREACH_RATES,
        "portfolio_kpis": PORTFOLIO_KPIS,
        "customer_detail": CUSTOMER_DETAIL,
        "standardize_features": STANDARDIZE_FEATURES,
        "segment_silhouette": SEGMENT_SILHOUETTE,
        "features_with_profile": FEATURES_WITH_PROFILE,
        "forecast_backtest": FORECAST_BACKTEST,
        "early_warning_backtest": EARLY_WARNING_BACKTEST,
        "population_refresh": POPULATION_REFRESH,
        "risk_watch_changes": RISK_WATCH_CHANGES,
        "payday_gaps": PAYDAY_GAPS,
        "overdraft_episodes": OVERDRAFT_EPISODES,
        "income_shock_stress": INCOME_SHOCK_STRESS,
        "savings_offers": SAVINGS_OFFERS,
    }
