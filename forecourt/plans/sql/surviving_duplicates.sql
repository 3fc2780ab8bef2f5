-- Dated reports that are equal once cleaned.
-- uses: clean_price_reports
SELECT servicestationname, address, suburb, postcode, brand, fuelcode, stated_at, price,
       count(*) AS copies, count(DISTINCT source_file) AS file_count, min(source_file) AS first_file
FROM clean_price_reports
WHERE stated_at IS NOT NULL
GROUP BY ALL
HAVING copies > 1
