"""DuckDB reference queries for the jobs in `reports`."""

from fundmill.plans.common_sql import (
    BENCHMARKS_CTES,
    FIRST_WORD,
    RATE_CTE,
    REQUESTS_CTES,
    RETURNS_CTES,
    pearson,
)

_YEAR_COLUMNS = ", ".join(
    [
        f"100 * (exp(sum(r) FILTER (month(ref_date) = {month})) - 1) AS m{month:02d}"
        for month in range(1, 13)
    ]
    + ["100 * (exp(sum(r)) - 1) AS ytd"]
)


def _metrics_sql(partition_key: str) -> str:
    """Build CTEs that compute metrics for each series in ``moments`` against its ``partition_key`` group's benchmark."""
    return f"""
    rated AS (
        SELECT *, if(100 * sqrt(252) * sd < 1e-8, 0, 100 * sqrt(252) * sd) AS volatility_pct,
               nullif(100 * (exp(252 * s / nullif(n_dates, 0)) - 1), 'inf'::DOUBLE) AS annualized_return_pct,
               nullif(100 * (exp(s) - 1), 'inf'::DOUBLE) AS total_return_pct
        FROM moments),
    with_excess AS (
        SELECT *, annualized_return_pct - max(if(series_id = benchmark_id, annualized_return_pct, NULL))
                  OVER (PARTITION BY {partition_key}) AS excess_return_pct
        FROM rated),
    metrics AS (
        SELECT *, if(isfinite(excess_return_pct / nullif(volatility_pct, 0)),
                     excess_return_pct / nullif(volatility_pct, 0), NULL) AS sharpe
        FROM with_excess)"""


PANELS_CTES = f"""{REQUESTS_CTES},
bench_days AS (
    SELECT request_id, ref_date, r AS b
    FROM windowed JOIN comparable USING (request_id) WHERE series_id = benchmark_id),
aligned AS (
    SELECT request_id, series_id, ref_date, benchmark_id, best_start_date, r
    FROM wanted JOIN comparable USING (request_id) JOIN bench_days USING (request_id)
    LEFT JOIN windowed USING (request_id, series_id, ref_date)),
panel AS (
    SELECT * FROM aligned
    QUALIFY NOT best_start_date OR bool_and(r IS NOT NULL) OVER (PARTITION BY request_id, ref_date))"""

SCREEN_CTES = f"""{RETURNS_CTES}, {BENCHMARKS_CTES},
subjects AS (
    SELECT unnest(['cdi', 'ibov']) AS benchmark_id, cnpj AS series_id FROM fund_register
    UNION ALL SELECT benchmark_id, benchmark_id FROM benchmark_ids),
observed AS (
    SELECT benchmark_id, cnpj AS series_id, r FROM daily JOIN benchmarks USING (ref_date)
    UNION ALL SELECT benchmark_id, benchmark_id, b FROM benchmarks),
moments AS (
    SELECT benchmark_id, series_id, n_dates, count(r) AS n_obs, coalesce(sum(r), 0) AS s, stddev_samp(r) AS sd
    FROM subjects LEFT JOIN observed USING (benchmark_id, series_id)
    LEFT JOIN (SELECT benchmark_id, count(*) AS n_dates FROM benchmarks GROUP BY ALL) USING (benchmark_id)
    GROUP BY ALL),
{_metrics_sql("benchmark_id")}"""

SERIES_RETURNS = f"""
WITH {RETURNS_CTES}, {BENCHMARKS_CTES}
SELECT cnpj AS series_id, ref_date, r AS log_return, exp(sum(r) OVER so_far) AS nav,
       100 * (exp(sum(r) OVER so_far) - 1) AS acc_return
FROM (SELECT * FROM daily WHERE cnpj NOT IN ('cdi', 'ibov') UNION ALL SELECT * FROM benchmarks)
WINDOW so_far AS (PARTITION BY cnpj ORDER BY ref_date)
"""

PERFORMANCE_TABLE = f"""
WITH {RETURNS_CTES}
SELECT cnpj, year(ref_date)::INT AS year, {FIRST_WORD} AS label, {_YEAR_COLUMNS}
FROM daily LEFT JOIN fund_register USING (cnpj) GROUP BY ALL
"""

ACCUMULATED_RETURN = f"""
WITH {RETURNS_CTES}
SELECT cnpj, ref_date, 100 * (exp(sum(r) OVER (PARTITION BY cnpj ORDER BY ref_date)) - 1) AS acc_return
FROM daily
"""

_FUND_VERSUS_TEMPLATE = """
SELECT cnpj, ref_date, 100 * (exp(sum(r) OVER so_far) - 1) AS fund_pct,
       100 * (exp(sum(b) OVER so_far) - 1) AS bench_pct, fund_pct - bench_pct > 1e-9 AS above
FROM daily JOIN {benchmark} USING (ref_date)
WINDOW so_far AS (PARTITION BY cnpj ORDER BY ref_date)
"""
FUND_VERSUS_RATE = (
    f"WITH {RETURNS_CTES}, {RATE_CTE} {_FUND_VERSUS_TEMPLATE.format(benchmark='rate')}"
)
FUND_VERSUS_INDEX = f"WITH {RETURNS_CTES}, {BENCHMARKS_CTES} {_FUND_VERSUS_TEMPLATE.format(benchmark='equity')}"

GAIN_OR_LOSS = f"""
WITH {RETURNS_CTES},
periods AS (
    SELECT cnpj, strftime(month, '%Y-%m') AS period, n_obs, return_pct AS raw FROM monthly
    UNION ALL SELECT cnpj, year::VARCHAR, n_obs, return_pct FROM yearly)
SELECT cnpj, period, n_obs, if(abs(raw) <= 1e-9, 0, raw) AS return_pct,
       if(raw < -1e-9, 'loss', 'gain') AS direction
FROM periods
"""

COMPARE_ALL_FUNDS = f"""
WITH {SCREEN_CTES}
SELECT benchmark_id, series_id, n_obs, volatility_pct, sharpe, annualized_return_pct, total_return_pct
FROM metrics
"""

REQUESTED_RETURNS = f"""
WITH {REQUESTS_CTES}
SELECT request_id, series_id, ref_date, r AS log_return, exp(sum(r) OVER so_far) AS nav,
       100 * (exp(sum(r) OVER so_far) - 1) AS acc_return
FROM requested
WINDOW so_far AS (PARTITION BY request_id, series_id ORDER BY ref_date)
"""

REQUESTED_PERFORMANCE = f"""
WITH {REQUESTS_CTES}
SELECT request_id, series_id, year(ref_date)::INT AS year, label, {_YEAR_COLUMNS}
FROM requested LEFT JOIN labels USING (series_id) GROUP BY ALL
"""

VERSUS_BENCHMARK = f"""
WITH {PANELS_CTES}
SELECT request_id, series_id, ref_date, 100 * (exp(sum(r) OVER so_far) - 1) AS fund_pct,
       100 * (exp(sum(b) OVER so_far) - 1) AS bench_pct, fund_pct - bench_pct > 1e-9 AS above
FROM requested JOIN bench_days USING (request_id, ref_date)
WINDOW so_far AS (PARTITION BY request_id, series_id ORDER BY ref_date)
"""

COMPARISON_DETAILS = f"""
WITH {PANELS_CTES},
moments AS (
    SELECT request_id, series_id, benchmark_id, count(*) AS n_dates, count(r) AS n_obs,
           coalesce(sum(r), 0) AS s, stddev_samp(r) AS sd
    FROM panel GROUP BY ALL),
{_metrics_sql("request_id")}
SELECT request_id, series_id, label, n_dates, n_obs, volatility_pct, sharpe, annualized_return_pct,
       total_return_pct
FROM metrics LEFT JOIN labels USING (series_id)
"""

COMPARISON_CURVES = f"""
WITH {PANELS_CTES}
SELECT request_id, series_id, ref_date, series_id = benchmark_id AS is_benchmark,
       if(r IS NULL, NULL, 100 * (exp(sum(r) OVER so_far) - 1)) AS acc_return
FROM panel
WINDOW so_far AS (PARTITION BY request_id, series_id ORDER BY ref_date)
"""

CORRELATION_MATRIX = f"""
WITH {PANELS_CTES}
SELECT request_id, a.series_id AS series_a, b.series_id AS series_b, count(a.r + b.r) AS n_obs,
       {pearson("a.r", "b.r")} AS corr
FROM panel a JOIN panel b USING (request_id, ref_date) GROUP BY ALL
"""
