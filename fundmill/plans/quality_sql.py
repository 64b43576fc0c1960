"""DuckDB reference queries for the jobs in `quality` that have exact results."""

from fundmill.plans.common_sql import IS_VALID_DATE, PRICES_CTES, RATE_CTE

COMPACT_QUOTAS = """
SELECT cnpj, ref_date, (year(ref_date) * 100 + month(ref_date))::INT AS ym,
       arg_max_null(quota, row_id) AS quota, count(*) AS n_versions, count(DISTINCT quota) AS n_values
FROM quotas WHERE ref_date IS NOT NULL GROUP BY cnpj, ref_date
"""

FUND_COVERAGE = f"""
WITH {PRICES_CTES}, {RATE_CTE},
counted AS (
    SELECT cnpj, count(*) AS total, count(*) FILTER ({IS_VALID_DATE}) AS dated,
           count(DISTINCT ref_date) FILTER ({IS_VALID_DATE}) AS n_days
    FROM quotas GROUP BY ALL),
spans AS (
    SELECT cnpj, count(*) AS priced, min(ref_date) AS first_date, max(ref_date) AS last_date
    FROM prices GROUP BY ALL),
unpriced AS (
    SELECT cnpj, count(*) AS missing
    FROM spans JOIN rate ON ref_date BETWEEN first_date AND last_date ANTI JOIN prices USING (cnpj, ref_date)
    GROUP BY ALL)
SELECT cnpj, cnpj IN (SELECT cnpj FROM fund_register) AS registered, coalesce(total, 0) AS n_rows,
       coalesce(total - dated, 0) AS n_undated, coalesce(dated - n_days, 0) AS n_superseded,
       coalesce(n_days, 0) - coalesce(priced, 0) AS n_invalid, coalesce(priced, 0) AS n_prices,
       first_date, last_date, coalesce(missing, 0) AS missing_days
FROM (SELECT cnpj FROM quotas UNION SELECT cnpj FROM fund_register)
LEFT JOIN counted USING (cnpj) LEFT JOIN spans USING (cnpj) LEFT JOIN unpriced USING (cnpj)
"""

PRICE_GAPS = f"""
WITH {PRICES_CTES}, {RATE_CTE},
steps AS (
    SELECT cnpj, lag(ref_date) OVER history AS before_date, ref_date AS after_date,
           100 * (quota / lag(quota) OVER history - 1) AS change_pct
    FROM prices WINDOW history AS (PARTITION BY cnpj ORDER BY ref_date))
SELECT cnpj, before_date, after_date, count(*) AS missing_days, change_pct
FROM steps JOIN rate ON ref_date > before_date AND ref_date < after_date GROUP BY ALL
"""

STALE_PRICE_RUNS = f"""
WITH {PRICES_CTES},
islands AS (
    SELECT *, max(ref_date) OVER (PARTITION BY cnpj) AS end_date,
           row_number() OVER (PARTITION BY cnpj ORDER BY ref_date)
           - row_number() OVER (PARTITION BY cnpj, quota ORDER BY ref_date) AS island
    FROM prices)
SELECT cnpj, min(ref_date) AS first_date, max(ref_date) AS last_date, count(*) AS n_prices, quota,
       bool_or(ref_date = end_date) AS ongoing
FROM islands GROUP BY cnpj, quota, island HAVING count(*) >= 5
"""

PRICE_JUMPS = f"""
WITH {PRICES_CTES},
around AS (
    SELECT *, lag(quota, 2) OVER history AS older, lag(quota) OVER history AS prev_quota,
           lead(quota) OVER history AS next_quota
    FROM prices WINDOW history AS (PARTITION BY cnpj ORDER BY ref_date))
SELECT cnpj, ref_date, quota, prev_quota, quota / prev_quota AS ratio,
       CASE WHEN prev_quota / older NOT BETWEEN 2e0 / 3 AND 1.5 AND abs(quota / older - 1) <= 0.2 THEN 'rebound'
            WHEN abs(next_quota / prev_quota - 1) <= 0.2 THEN 'spike'
            WHEN next_quota IS NULL THEN 'unconfirmed' ELSE 'shift' END AS kind
FROM around WHERE ratio NOT BETWEEN 2e0 / 3 AND 1.5
"""

REPAIRED_PRICES = f"""
WITH {PRICES_CTES}, jumps AS ({PRICE_JUMPS})
SELECT cnpj, ref_date, quota, if(isfinite(scale), scale, NULL) AS factor,
       if(isfinite(quota * scale), quota * scale, NULL) AS adjusted_quota
FROM (
    SELECT kept.*, coalesce(product(shift.ratio ORDER BY shift.ref_date DESC), 1) AS scale
    FROM (SELECT * FROM prices ANTI JOIN (SELECT * FROM jumps WHERE kind = 'spike') USING (cnpj, ref_date)) AS kept
    LEFT JOIN jumps AS shift ON shift.cnpj = kept.cnpj AND shift.kind = 'shift' AND shift.ref_date > kept.ref_date
    GROUP BY ALL)
"""
