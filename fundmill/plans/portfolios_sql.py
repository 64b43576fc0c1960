"""DuckDB reference query for the job in `portfolios` that has a closed-form result."""

from fundmill.plans.common_sql import REQUESTS_CTES

BASKET_RETURNS = f"""
WITH {REQUESTS_CTES},
members AS (
    SELECT request_id, series_id, strftime(ref_date, '%Y-%m') AS period, 100 * (exp(sum(r)) - 1) AS member_pct
    FROM requested GROUP BY ALL)
SELECT request_id, period, count(*) AS n_members, avg(member_pct) AS return_pct,
       product(1 + avg(member_pct) / 100) OVER (PARTITION BY request_id ORDER BY period) AS nav
FROM members GROUP BY request_id, period
"""
