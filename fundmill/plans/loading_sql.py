"""DuckDB reference queries for the jobs in `loading` that do not read raw file bytes."""

from fundmill.plans.common_sql import CATALOG_CTES, RATE_FILES_CTES

REFRESHED_RATES = f"""
WITH {CATALOG_CTES}, {RATE_FILES_CTES},
appended AS (
    SELECT ref_date, arg_min(cdi, file_name) AS cdi FROM parsed_rates
    WHERE file_name IN (SELECT file_name FROM listed_files WHERE is_current AND folder = 'rates')
      AND file_name NOT IN (SELECT file_name FROM loaded_files)
      AND ref_date NOT IN (SELECT ref_date FROM cdi_rates)
    GROUP BY ALL)
SELECT ref_date, cdi, pow(1 + cdi / 100, 1e0 / 252) AS d_factor
FROM (SELECT ref_date, cdi FROM cdi_rates UNION SELECT * FROM appended)
"""
