"""DuckDB reference queries for the final output tables of the jobs in `streams`."""

from fundmill.plans.common_sql import (
    IS_VALID_DATE,
    RATE_FILES_CTES,
    RETURNS_CTES,
    IS_VALID_PRICE,
)

RATE_INDEX = f"""
WITH {RATE_FILES_CTES}
SELECT ref_date, d_factor, product(d_factor) OVER (ORDER BY ref_date) AS nav
FROM (SELECT ref_date, pow(1 + arg_min(cdi, file_name) / 100, 1e0 / 252) AS d_factor FROM parsed_rates GROUP BY ALL)
"""

LATEST_PRICES = f"""
SELECT cnpj, ref_date, quota, count(*) OVER (PARTITION BY cnpj) AS n_accepted
FROM quotas WHERE {IS_VALID_DATE} AND {IS_VALID_PRICE}
QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY ref_date DESC, row_id DESC) = 1
"""

MONTHLY_RETURNS = f"WITH {RETURNS_CTES} SELECT cnpj, strftime(month, '%Y-%m') AS period, n_obs, return_pct FROM monthly"

DRAWDOWN_ALERTS = f"""
WITH accepted AS (
    SELECT * FROM quotas WHERE {IS_VALID_DATE} AND {IS_VALID_PRICE}
    QUALIFY coalesce(ref_date > max(ref_date) OVER (
        PARTITION BY cnpj ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)),
peaks AS (SELECT *, max(quota) OVER (PARTITION BY cnpj ORDER BY row_id) AS peak_quota FROM accepted),
dated_peaks AS (SELECT *, min(ref_date) OVER (PARTITION BY cnpj, peak_quota) AS peak_date FROM peaks)
SELECT cnpj, ref_date, quota, peak_date, peak_quota, 100 * (1 - quota / peak_quota) AS drawdown_pct
FROM dated_peaks WHERE quota < 0.9e0 * peak_quota
QUALIFY row_number() OVER (PARTITION BY cnpj, peak_date ORDER BY row_id) = 1
"""

DAILY_COVERAGE = f"""
SELECT ref_date, if(fund_register.cnpj IS NULL, 'unregistered', coalesce(classe, 'unclassified')) AS class_name,
       count(*) AS n_rows, count(DISTINCT quotas.cnpj) AS n_funds,
       count(DISTINCT quotas.cnpj) FILTER ({IS_VALID_PRICE}) AS n_valid_funds
FROM quotas LEFT JOIN fund_register ON quotas.cnpj = fund_register.cnpj WHERE {IS_VALID_DATE} GROUP BY ALL
"""
