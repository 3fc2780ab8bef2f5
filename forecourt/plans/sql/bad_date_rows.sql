-- The missing and placeholder dates with their files.
-- uses: stripped_reports
SELECT priceupdateddate, source_file
FROM stripped_reports
WHERE coalesce(priceupdateddate, '') IN ('', '--', '-', 'null', 'n/a', 'na', '0')
