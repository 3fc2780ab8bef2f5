-- The month that each file's URL names.
WITH files AS (
    SELECT source_file, count(*) AS row_count, translate(lower(source_file), '-_', '') AS token
    FROM price_reports
    GROUP BY source_file
)
SELECT source_file,
       make_date(
           CASE WHEN token LIKE '%2024%' THEN 2024 WHEN token LIKE '%25%' THEN 2025 END,
           (SELECT min(m) FROM range(1, 13) AS months(m)
            WHERE contains(token, lower(strftime(make_date(2000, m, 1), '%b')))),
           1
       ) AS file_month,
       row_count
FROM files
