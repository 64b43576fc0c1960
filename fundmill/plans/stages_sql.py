"""DuckDB reference queries for the jobs in `stages`."""

from fundmill.plans.common_sql import (
    BENCHMARKS_CTES,
    IS_VALID_DATE,
    PRICES_CTES,
    REQUESTS_CTES,
    RETURNS_CTES,
)
from fundmill.plans.reports_sql import PANELS_CTES, SCREEN_CTES

REGISTERED_QUOTAS = f"WITH {PRICES_CTES} SELECT * FROM winners WHERE cnpj IN (SELECT cnpj FROM fund_register)"

REQUESTED_PRICES = f"""
WITH {REQUESTS_CTES}
SELECT request_id, series_id, ref_date,
       (row_number() OVER (PARTITION BY request_id, series_id ORDER BY ref_date))::INT AS seq, quota, in_window
FROM visible SEMI JOIN listed USING (request_id, series_id)
"""

FUND_NAMES = f"""
WITH {REQUESTS_CTES}
SELECT request_id, series_id, denom_social FROM listed LEFT JOIN fund_register ON cnpj = series_id
"""

DAILY_FACTOR = f"""
WITH {PRICES_CTES}
SELECT day.cnpj, day.ref_date, day.quota, base.ref_date AS base_date,
       coalesce(if(isfinite(day.quota) AND day.quota > 0, day.quota / base.quota, NULL), 1) AS d_factor
FROM (SELECT * FROM winners WHERE {IS_VALID_DATE}) AS day
ASOF LEFT JOIN prices base ON day.cnpj = base.cnpj AND day.ref_date > base.ref_date
"""

MONTHLY_RETURNS = (
    f"WITH {RETURNS_CTES} SELECT cnpj, month, n_obs, return_pct FROM monthly"
)

YEARLY_RETURNS = f"WITH {RETURNS_CTES} SELECT cnpj, year, n_obs, return_pct FROM yearly"

SHARED_DATES = f"""
WITH {RETURNS_CTES}, {BENCHMARKS_CTES}
SELECT cnpj, benchmark_id, ref_date, r AS log_return, b AS bench_return
FROM daily JOIN benchmarks USING (ref_date)
"""

ALIGN_TO_BENCHMARK = f"WITH {PANELS_CTES} SELECT request_id, series_id, ref_date, r AS log_return FROM aligned"

COMPLETE_DATES = f"""
WITH {PANELS_CTES}
SELECT request_id, series_id, ref_date, r AS log_return FROM panel WHERE r IS NOT NULL
"""

EXCESS_RETURN = f"WITH {SCREEN_CTES} SELECT benchmark_id, series_id, annualized_return_pct, excess_return_pct FROM metrics"
