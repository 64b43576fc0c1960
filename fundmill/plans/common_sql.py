"""Common table expressions for the DuckDB reference queries in the ``*_sql`` modules.

The queries express each definition as directly as SQL allows, regardless of performance, and share
no logic with the Spark code. The tests compare the results of the two implementations.
"""

IS_VALID_DATE = "ref_date BETWEEN DATE '1990-01-01' AND DATE '2100-01-01'"
IS_VALID_PRICE = "(isfinite(quota) AND quota > 0)"
FIRST_WORD = r"nullif(regexp_extract(denom_social, '[^\s\x0b\x85\pZ]+'), '')"


def log_return(partition_by: str) -> str:
    """Build the SQL for a row's log return since the previous valid quota in its ``partition_by`` partition."""
    return f"""coalesce(ln(
        CASE WHEN {IS_VALID_PRICE} THEN quota END / last_value(CASE WHEN {IS_VALID_PRICE} THEN quota END IGNORE NULLS) OVER (
            PARTITION BY {partition_by} ORDER BY ref_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), 0)"""


def pearson(x: str, y: str) -> str:
    """Build the SQL for the Pearson correlation of two columns, null if either is constant where both are non-null."""
    return f"CASE WHEN regr_sxx({y}, {x}) > 1e-20 AND regr_syy({y}, {x}) > 1e-20 THEN corr({y}, {x}) END"


PRICES_CTES = f"""
winners AS (
    SELECT cnpj, ref_date, quota FROM quotas WHERE ref_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cnpj, ref_date ORDER BY row_id DESC) = 1),
prices AS (SELECT * FROM winners WHERE {IS_VALID_DATE} AND {IS_VALID_PRICE})"""

RATE_CTE = (
    "rate AS (SELECT DISTINCT ref_date, ln(1 + cdi / 100) / 252 AS b FROM cdi_rates)"
)

RETURNS_CTES = f"""{PRICES_CTES},
daily AS (SELECT cnpj, ref_date, {log_return("cnpj")} AS r FROM winners WHERE {IS_VALID_DATE}),
monthly AS (
    SELECT cnpj, date_trunc('month', ref_date)::DATE AS month, count(*) AS n_obs, sum(r) AS s,
           100 * (exp(sum(r)) - 1) AS return_pct
    FROM daily GROUP BY ALL),
yearly AS (
    SELECT cnpj, year(ref_date)::INT AS year, count(*) AS n_obs, sum(r) AS s,
           100 * (exp(sum(r)) - 1) AS return_pct
    FROM daily GROUP BY ALL)"""

BENCHMARKS_CTES = f"""{RATE_CTE},
index_quotas AS (SELECT 'ibov' AS series_id, ref_date, adj_close AS quota FROM index_prices),
equity AS (SELECT ref_date, {log_return("series_id")} AS b FROM index_quotas WHERE {IS_VALID_DATE}),
benchmark_ids AS (SELECT unnest(['cdi', 'ibov']) AS benchmark_id),
benchmarks AS (SELECT 'cdi' AS benchmark_id, * FROM rate UNION ALL SELECT 'ibov', * FROM equity)"""

REQUESTS_CTES = f"""{PRICES_CTES}, {BENCHMARKS_CTES},
asks AS (
    SELECT request_id, fund_ids, coalesce(start_date, DATE '1990-01-01') AS start_date,
           coalesce(end_date, DATE '2100-01-01') AS end_date, coalesce(benchmark_id, 'cdi') AS benchmark_id,
           coalesce(best_start_date, false) AS best_start_date
    FROM report_requests),
comparable AS (SELECT * FROM asks WHERE benchmark_id IN ('cdi', 'ibov')),
listed AS (
    SELECT DISTINCT * FROM (SELECT request_id, unnest(fund_ids) AS series_id FROM asks)
    WHERE series_id IS NOT NULL),
wanted AS (SELECT * FROM listed UNION SELECT request_id, benchmark_id FROM comparable),
visible AS (
    SELECT request_id, series_id, ref_date, quota, ref_date >= start_date AS in_window
    FROM wanted JOIN asks USING (request_id)
    JOIN (SELECT * FROM index_quotas UNION ALL SELECT * FROM winners WHERE cnpj NOT IN ('cdi', 'ibov'))
        USING (series_id)
    WHERE ref_date BETWEEN start_date - if(series_id = 'ibov', 7, 6) AND end_date),
windowed AS (
    SELECT request_id, series_id, ref_date, {log_return("request_id, series_id")} AS r
    FROM visible QUALIFY in_window
    UNION ALL
    SELECT request_id, series_id, ref_date, b
    FROM wanted JOIN asks USING (request_id) JOIN rate ON ref_date BETWEEN start_date AND end_date
    WHERE series_id = 'cdi'),
requested AS (SELECT * FROM windowed SEMI JOIN listed USING (request_id, series_id)),
labels AS (
    SELECT cnpj AS series_id, {FIRST_WORD} AS label FROM fund_register WHERE cnpj NOT IN ('cdi', 'ibov')
    UNION ALL SELECT benchmark_id, upper(benchmark_id) FROM benchmark_ids)"""

CATALOG_CTES = r"""
html_rows AS (
    SELECT listing_id, folder, generate_subscripts(cells, 1) AS place,
           regexp_replace(unnest(cells), '<[^>]*>', '', 'g') AS text,
           CASE folder WHEN 'register' THEN 29 WHEN 'daily/HIST' THEN 22 WHEN 'daily' THEN 24 END AS width
    FROM (SELECT *, regexp_extract_all(regexp_extract(body, '(?is)<table.*?</table>'), '(?is)<tr.*?</tr>') AS cells
          FROM listings)),
entries AS (
    SELECT listing_id, folder, place, left(text, width) AS file_name,
           try_strptime(substr(text, width + 1, 16), '%Y-%m-%d %H:%M') AS url_date
    FROM html_rows
    WHERE starts_with(text, if(folder = 'register', 'inf_cadastral_fi_', 'inf_diario_fi_'))
      AND url_date IS NOT NULL
    UNION ALL
    SELECT * FROM (
        SELECT listing_id, folder, generate_subscripts(words, 1), unnest(words) AS word, NULL
        FROM (SELECT *, regexp_extract_all(body, '\S+') AS words FROM listings WHERE folder = 'rates'))
    WHERE ends_with(word, '.txt')),
listed_files AS (
    SELECT listing_id, (row_number() OVER (PARTITION BY listing_id ORDER BY place))::INT AS pos,
           folder, file_name, url_date,
           listing_id IN (SELECT max(listing_id) FROM listings GROUP BY folder) AS is_current
    FROM entries)"""

RATE_FILES_CTES = r"""
parsed_rates AS (
    SELECT file_name, try_strptime(left(file_name, 8), '%Y%m%d')::DATE AS ref_date,
           try_cast(regexp_extract(split_part(content, chr(10), 1), '^\s*(\d{1,9})\s*$', 1) AS INT) / 100 AS cdi
    FROM rate_files
    WHERE regexp_full_match(file_name, '\d{8}.*\.txt') AND ref_date IS NOT NULL AND cdi IS NOT NULL)"""
