"""DuckDB reference queries for the jobs in `peers` that have exact results."""

from fundmill.plans.common_sql import FIRST_WORD, RATE_CTE, RETURNS_CTES, pearson


def _fund_pairs_ctes(group_expr: str) -> str:
    """Build CTEs that correlate, on CDI dates, each ordered pair of registered funds matching on ``group_expr``."""
    return f"""{RETURNS_CTES}, {RATE_CTE},
    grouped AS (
        SELECT cnpj, ref_date, r, taxa_adm, {group_expr} AS grp
        FROM daily JOIN fund_register USING (cnpj) SEMI JOIN rate USING (ref_date)),
    pairs AS (
        SELECT a.cnpj AS cnpj_a, b.cnpj AS cnpj_b, grp, a.taxa_adm - b.taxa_adm AS fee_saving, count(*) AS n_obs,
               {pearson("a.r", "b.r")} AS corr
        FROM grouped a JOIN grouped b USING (grp, ref_date) WHERE a.cnpj <> b.cnpj GROUP BY ALL)"""


CLASS_LEAGUE_TABLE = f"""
WITH {RETURNS_CTES}, {RATE_CTE},
rate_years AS (
    SELECT year(ref_date)::INT AS year, count(*) AS n, 100 * (exp(252 * sum(b) / count(*)) - 1) AS rate_pct
    FROM rate GROUP BY ALL),
funds AS (
    SELECT classe, year, cnpj, rate_pct, 100 * (exp(252 * sum(r) / n) - 1) AS annualized_return_pct,
           100 * sqrt(252) * stddev_samp(r) AS volatility_pct
    FROM daily JOIN rate USING (ref_date) JOIN fund_register USING (cnpj) JOIN rate_years ON year = year(ref_date)
    WHERE classe IS NOT NULL GROUP BY classe, year, cnpj, rate_pct, n
    HAVING 10 * count(*) >= 9 * n AND volatility_pct > 1e-8)
SELECT classe, year, (row_number() OVER (league ORDER BY round(sharpe, 6) DESC, cnpj))::INT AS rank, cnpj, sharpe,
       annualized_return_pct, volatility_pct, count(*) OVER league AS n_peers
FROM (SELECT *, (annualized_return_pct - rate_pct) / volatility_pct AS sharpe FROM funds)
WINDOW league AS (PARTITION BY classe, year) QUALIFY rank <= 10
"""

CLASS_INDEX = f"""
WITH {RETURNS_CTES}, {RATE_CTE}
SELECT classe, ref_date, count(*) AS n_funds, avg(r) AS mean_log_return, median(r) AS median_log_return,
       100 * exp(sum(median(r)) OVER (PARTITION BY classe ORDER BY ref_date)) AS level
FROM daily JOIN rate USING (ref_date) JOIN fund_register USING (cnpj)
WHERE classe IS NOT NULL GROUP BY classe, ref_date
"""

CLASS_YEAR_ROLLUP = f"""
WITH {RETURNS_CTES}
SELECT ['class_year', 'class', 'year', 'all'][grouping(named, year) + 1] AS grain, coalesce(named, 'all') AS class_name,
       coalesce(year::VARCHAR, 'all') AS period, count(DISTINCT cnpj) AS n_funds, count(*) AS n_values,
       count(*) FILTER (return_pct < -1e-9) AS n_losses, median(return_pct) AS median_pct,
       min(return_pct) AS min_pct, max(return_pct) AS max_pct
FROM (SELECT *, coalesce(classe, 'unclassified') AS named FROM yearly JOIN fund_register USING (cnpj))
GROUP BY CUBE (named, year) HAVING count(*) > 0
"""

QUARTILE_TRANSITIONS = f"""
WITH {RETURNS_CTES},
ranked AS (
    SELECT classe, year, cnpj, max(year) OVER (PARTITION BY classe) AS last_year,
           (4 * (row_number() OVER (league ORDER BY round(s, 9) DESC, cnpj) - 1)
            // count(*) OVER league + 1)::INT AS quartile
    FROM yearly JOIN fund_register USING (cnpj) WHERE classe IS NOT NULL AND n_obs >= 100
    WINDOW league AS (PARTITION BY classe, year)),
moves AS (
    SELECT a.classe, a.year, a.quartile AS from_quartile, coalesce(b.quartile, 0) AS to_quartile, count(*) AS n_funds
    FROM ranked a LEFT JOIN ranked b ON a.cnpj = b.cnpj AND b.year = a.year + 1
    WHERE a.year < a.last_year GROUP BY ALL)
SELECT *, n_funds / sum(n_funds) OVER (PARTITION BY classe, year, from_quartile) AS share FROM moves
"""

FEE_BANDS = f"""
WITH {RETURNS_CTES}
SELECT classe, CASE WHEN taxa_adm <= 0 THEN 'none' WHEN taxa_adm <= 0.5 THEN 'low' WHEN taxa_adm <= 1.5 THEN 'mid'
                    ELSE 'high' END AS fee_band,
       taxa_perfm > 0 AS has_performance_fee, count(*) AS n_funds, avg(taxa_adm) AS mean_fee,
       median(yearly_pct) AS median_return_pct
FROM (SELECT cnpj, 100 * (exp(252 * avg(r)) - 1) AS yearly_pct FROM daily GROUP BY ALL HAVING count(*) >= 252)
JOIN fund_register USING (cnpj) WHERE classe IS NOT NULL GROUP BY ALL
"""

SURVIVORSHIP_BIAS = f"""
WITH {RETURNS_CTES}
SELECT strftime(month, '%Y-%m') AS period, count(*) FILTER (survives) AS n_survivors,
       count(*) FILTER (NOT survives) AS n_gone, median(return_pct) AS all_pct,
       median(return_pct) FILTER (survives) AS survivors_pct, median(return_pct) FILTER (NOT survives) AS gone_pct,
       survivors_pct - all_pct AS bias_pct
FROM (SELECT *, cnpj IN (SELECT cnpj FROM fund_register) AS survives FROM monthly) GROUP BY month
"""

MOMENTUM_QUINTILES = f"""
WITH {RETURNS_CTES},
picks AS (
    SELECT cnpj, (month + to_months(months_on))::DATE AS month, round(sum(s), 9) AS momentum
    FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS months_on FROM monthly) GROUP BY 1, 2 HAVING count(*) = 6),
ranked AS (
    SELECT *, (5 * (row_number() OVER (field ORDER BY momentum DESC, cnpj) - 1)
               // count(*) OVER field + 1)::INT AS quintile
    FROM picks WHERE month <= (SELECT max(month) FROM monthly) WINDOW field AS (PARTITION BY month))
SELECT strftime(month, '%Y-%m') AS period, quintile, count(*) AS n_funds, avg(coalesce(return_pct, 0)) AS return_pct
FROM ranked LEFT JOIN monthly USING (cnpj, month) GROUP BY 1, 2
"""

FAMILY_CORRELATIONS = f"""
WITH {_fund_pairs_ctes(f"upper({FIRST_WORD})")}
SELECT cnpj_a, cnpj_b, grp AS family, n_obs, corr FROM pairs WHERE cnpj_a < cnpj_b AND n_obs >= 2
"""

CLASS_CORRELATIONS = f"""
WITH {_fund_pairs_ctes("classe")}
SELECT cnpj_a, cnpj_b, grp AS classe, n_obs, corr, fee_saving FROM pairs WHERE n_obs >= 120 AND corr IS NOT NULL
"""

CORRELATED_PEERS = f"""
SELECT cnpj_a AS cnpj, (row_number() OVER (PARTITION BY cnpj_a ORDER BY round(corr, 7) DESC, cnpj_b))::INT AS rank,
       cnpj_b AS peer_cnpj, n_obs, corr, fee_saving
FROM ({CLASS_CORRELATIONS}) QUALIFY rank <= 5
"""

CLONE_FUND_GROUPS = f"""
WITH RECURSIVE {_fund_pairs_ctes(f"upper({FIRST_WORD})")},
links AS MATERIALIZED (SELECT cnpj_a, cnpj_b FROM pairs WHERE n_obs >= 120 AND corr >= 0.99),
reach AS (
    SELECT cnpj, cnpj AS reached FROM fund_register
    UNION SELECT cnpj, cnpj_b FROM reach JOIN links ON cnpj_a = reached)
SELECT cnpj, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
"""
