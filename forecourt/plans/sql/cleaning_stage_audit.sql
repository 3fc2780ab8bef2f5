-- The rows and null dates after each cleaning stage.
-- uses: assessed_reports
WITH priced AS (
    SELECT * FROM assessed_reports WHERE price_value BETWEEN 50 AND 300
), stages(stage_no, stage, rows_out, null_dates) AS (
    SELECT 1, 'drop_empty', coalesce(sum(copies), 0)::BIGINT,
           coalesce(sum(copies) FILTER (priceupdateddate IS NULL), 0)::BIGINT
    FROM assessed_reports
    UNION ALL
    SELECT 2, 'drop_repeats', count(*), count(*) - count(priceupdateddate) FROM assessed_reports
    UNION ALL
    SELECT 3, 'price_range', count(*), count(*) - count(priceupdateddate) FROM priced
    UNION ALL
    SELECT 4, 'fill_dates', count(*), count(*) FILTER (undated AND file_month IS NULL) FROM priced
    UNION ALL
    SELECT 5, 'parse_dates', count(*), count(*) - count(if(undated, file_month, stated_at))
    FROM priced
    UNION ALL
    SELECT 6, 'require_fields', count(*), 0 FROM priced WHERE reason IS NULL
)
SELECT stage_no, stage,
       coalesce(lag(rows_out) OVER (ORDER BY stage_no), (SELECT count(*) FROM price_reports))
           AS rows_in,
       rows_out, null_dates
FROM stages
