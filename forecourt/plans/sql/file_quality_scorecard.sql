-- What survives cleaning from each file, and how its dates fit the file's month.
-- uses: source_file_months, clean_price_reports
WITH files AS (
    SELECT regexp_replace(
               source_file, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'
           ) AS source_file,
           file_month,
           sum(row_count)::BIGINT AS raw_rows
    FROM source_file_months
    GROUP BY 1, 2
)
SELECT source_file, file_month, raw_rows,
       count(price) AS clean_rows,
       count(price) - count(stated_at) AS filled_rows,
       count(*) FILTER (stated_at < file_month) AS earlier_rows,
       count(*) FILTER (stated_at >= file_month + INTERVAL 1 MONTH) AS later_rows,
       min(stated_at)::DATE AS first_day,
       max(stated_at)::DATE AS last_day
FROM files LEFT JOIN clean_price_reports USING (source_file)
GROUP BY source_file, file_month, raw_rows
