"""DuckDB reference queries for the `fact_sheets` jobs that have a closed-form result."""

from fundmill.plans.common_sql import (
    BENCHMARKS_CTES,
    PRICES_CTES,
    RATE_CTE,
    RETURNS_CTES,
    pearson,
)
from fundmill.plans.reports_sql import FUND_VERSUS_RATE

TRAILING_RETURNS = f"""
WITH {PRICES_CTES}, {RATE_CTE},
horizons AS (
    SELECT *, unnest([1, 3, 6, 12, 24, 36]) AS horizon_months
    FROM (SELECT cnpj, max(ref_date) AS end_date, arg_max(quota, ref_date) AS end_quota FROM prices GROUP BY ALL)),
based AS (
    SELECT cnpj, horizon_months, max(ref_date) AS base_date, end_date,
           100 * (max(end_quota) / arg_max(quota, ref_date) - 1) AS return_pct
    FROM horizons JOIN prices USING (cnpj) WHERE ref_date <= end_date - to_months(horizon_months) GROUP BY ALL),
accrued AS (
    SELECT based.*, 100 * (exp(coalesce(sum(b), 0)) - 1) AS cdi_pct
    FROM based LEFT JOIN rate ON ref_date > base_date AND ref_date <= end_date GROUP BY ALL)
SELECT *, 100 * return_pct / nullif(cdi_pct, 0) AS pct_of_cdi FROM accrued
"""

MONTH_END_PRICES = f"""
WITH {PRICES_CTES},
month_ends AS (
    SELECT cnpj, last_day(unnest(generate_series(
               date_trunc('month', min(ref_date)), date_trunc('month', max(ref_date)), INTERVAL 1 MONTH))) AS month_end
    FROM prices GROUP BY cnpj)
SELECT m.cnpj, month_end, ref_date AS price_date, quota, (month_end - ref_date)::INT AS age_days
FROM month_ends m ASOF JOIN prices p ON m.cnpj = p.cnpj AND month_end >= ref_date
"""

ROLLING_RISK = f"""
WITH {RETURNS_CTES}, {RATE_CTE},
windows AS (
    SELECT cnpj, ref_date, 100 * (exp(sum(r) OVER past_year) - 1) AS return_pct,
           100 * (exp(sum(b) OVER past_year) - 1) AS cdi_pct, 100 * sqrt(252) * stddev_samp(r) OVER past_year AS raw
    FROM daily JOIN rate USING (ref_date)
    WINDOW past_year AS (PARTITION BY cnpj ORDER BY ref_date ROWS 251 PRECEDING)
    QUALIFY count(*) OVER past_year = 252)
SELECT cnpj, ref_date, return_pct, cdi_pct, if(raw < 0.0001, 0, raw) AS volatility_pct,
       (return_pct - cdi_pct) / nullif(volatility_pct, 0) AS sharpe
FROM windows
"""

EWMA_VOLATILITY = f"""
WITH {PRICES_CTES},
moves AS (
    SELECT cnpj, ref_date, ln(quota / lag(quota) OVER history) AS r, row_number() OVER history AS place
    FROM prices WINDOW history AS (PARTITION BY cnpj ORDER BY ref_date) QUALIFY place > 1)
SELECT cnpj, today.ref_date, 100 * sqrt(252 * sum(
           if(past.place = 2, 1e0, 0.06e0) * past.r * past.r * pow(0.94e0, today.place - past.place))) AS volatility_pct
FROM moves today JOIN moves past USING (cnpj) WHERE past.place <= today.place GROUP BY ALL
"""

DRAWDOWN_EPISODES = f"""
WITH {PRICES_CTES},
below AS (
    SELECT *, max(quota) OVER history AS peak, row_number() OVER history AS place,
           lag(ref_date) OVER history AS day_before, lead(ref_date) OVER history AS day_after
    FROM prices WINDOW history AS (PARTITION BY cnpj ORDER BY ref_date) QUALIFY quota < peak),
episodes AS (
    SELECT cnpj, min(day_before) AS peak_date, first(ref_date ORDER BY quota, ref_date) AS trough_date,
           last(day_after ORDER BY ref_date) AS recovery_date, count(*) AS n_prices,
           100 * (1 - min(quota) / max(peak)) AS depth_pct
    FROM (SELECT *, place - row_number() OVER (PARTITION BY cnpj ORDER BY ref_date) AS island FROM below)
    GROUP BY cnpj, island)
SELECT *, row_number() OVER (PARTITION BY cnpj ORDER BY depth_pct DESC, peak_date) = 1 AS is_deepest FROM episodes
"""

TAIL_RISK = f"""
WITH {RETURNS_CTES},
years AS (
    SELECT cnpj, year(ref_date)::INT AS year, count(*) AS n_obs,
           list(100 * (1 - exp(r)) ORDER BY r)[1:(count(*) + 19) // 20] AS losses,
           100 * sqrt(252 * sum(if(r < 0, r * r, 0)) / count(*)) AS downside_volatility_pct
    FROM daily GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT cnpj, year, n_obs, losses[-1] AS var_pct, list_avg(losses) AS shortfall_pct, losses[1] AS worst_pct,
       downside_volatility_pct
FROM years
"""

INDEX_REGRESSION = f"""
WITH {RETURNS_CTES}, {BENCHMARKS_CTES}
SELECT cnpj, count(*) AS n_obs, if(regr_sxx(r, b) > 1e-20, regr_slope(r, b), NULL) AS beta,
       if(regr_sxx(r, b) > 1e-20, 25200 * regr_intercept(r, b), NULL) AS alpha_pct,
       pow({pearson("b", "r")}, 2) AS r_squared, 100 * sqrt(252) * stddev_samp(r - b) AS tracking_error_pct
FROM daily JOIN equity USING (ref_date) GROUP BY cnpj HAVING count(*) >= 60
"""

STATED_BENCHMARK_EXCESS = f"""
WITH {RETURNS_CTES}, {BENCHMARKS_CTES},
months AS (
    SELECT cnpj, year(ref_date)::INT AS year, month(ref_date), benchmark_id, sum(r) AS fund, sum(b) AS bench
    FROM daily JOIN fund_register USING (cnpj) JOIN benchmarks USING (ref_date)
    WHERE benchmark_id = if(rentab_fundo ILIKE '%ibov%', 'ibov', 'cdi') GROUP BY ALL)
SELECT cnpj, year, benchmark_id, 100 * (exp(sum(fund)) - 1) AS fund_pct, 100 * (exp(sum(bench)) - 1) AS bench_pct,
       fund_pct - bench_pct AS excess_pct, count(*) AS n_months, count(*) FILTER (fund - bench > 1e-12) AS months_beaten
FROM months GROUP BY cnpj, year, benchmark_id
"""

BENCHMARK_SPELLS = f"""
SELECT cnpj, min(ref_date) AS first_date, max(ref_date) AS last_date, above, count(*) AS n_days,
       max(abs(fund_pct - bench_pct)) AS max_gap_pct
FROM (SELECT *, row_number() OVER (PARTITION BY cnpj ORDER BY ref_date)
                - row_number() OVER (PARTITION BY cnpj, above ORDER BY ref_date) AS island
      FROM ({FUND_VERSUS_RATE}))
GROUP BY cnpj, above, island
"""

OFF_CALENDAR_RETURNS = f"""
WITH {RETURNS_CTES}, {BENCHMARKS_CTES}
SELECT cnpj, benchmark_id, count(*) FILTER (b IS NULL) AS lost_days, 100 * (exp(sum(r)) - 1) AS own_total_pct,
       100 * (exp(sum(if(b IS NULL, 0, r))) - 1) AS aligned_total_pct
FROM (SELECT *, unnest(['cdi', 'ibov']) AS benchmark_id FROM daily)
LEFT JOIN benchmarks USING (benchmark_id, ref_date)
GROUP BY cnpj, benchmark_id HAVING lost_days > 0
"""
