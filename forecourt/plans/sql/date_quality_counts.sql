-- Null, blank and placeholder dates among the distinct reports.
-- uses: stripped_reports
SELECT count(*) AS row_count,
       count(*) FILTER (priceupdateddate IS NULL) AS null_count,
       count(*) FILTER (priceupdateddate = '') AS blank_count,
       count(*) FILTER (lower(priceupdateddate) IN ('--', '-', 'null', 'n/a', 'na', '0'))
           AS sentinel_count,
       null_count + blank_count + sentinel_count AS total_bad
FROM stripped_reports
