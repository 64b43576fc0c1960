"""DuckDB reference queries for the `files` jobs that do not read file contents."""

from fundmill.plans.common_sql import CATALOG_CTES

LISTING_CATALOG = f"""
WITH {CATALOG_CTES}
SELECT listing_id, pos, folder, file_name, url_date,
       CASE WHEN folder = 'rates' THEN 'txt' WHEN length(file_name) = 22 THEN 'zip' ELSE 'csv' END AS file_format,
       folder || '/' || file_name AS path, is_current
FROM listed_files
"""

PENDING_FILES = f"""
WITH {CATALOG_CTES},
on_offer AS (
    SELECT * FROM listed_files WHERE is_current AND folder <> 'register'
    QUALIFY row_number() OVER (PARTITION BY folder, file_name ORDER BY pos DESC) = 1)
SELECT folder, file_name, url_date, last_modified,
       CASE WHEN last_modified IS NULL THEN 'new' WHEN url_date::DATE > last_modified THEN 'restated'
            ELSE 'current' END AS status,
       if(folder = 'rates',
          (SELECT count(*) FROM rate_files r WHERE r.file_name = on_offer.file_name),
          (SELECT count(*) FROM price_files p WHERE p.file_name = on_offer.file_name AND published_at = url_date)
       ) AS n_pieces
FROM on_offer LEFT JOIN (SELECT DISTINCT * FROM loaded_files) USING (file_name)
"""
