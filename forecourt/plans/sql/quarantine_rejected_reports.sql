-- Every raw row that cleaning drops, with the first reason that applies.
-- uses: assessed_reports
WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY price_reports) AS copy_no,
           coalesce(
               servicestationname, address, suburb, postcode, brand, fuelcode, priceupdateddate,
               price
           ) IS NULL AS is_empty
    FROM price_reports
)
SELECT * EXCLUDE (copy_no, is_empty), if(is_empty, 'empty_row', 'repeated_row') AS reason
FROM numbered
WHERE is_empty OR copy_no > 1
UNION ALL
SELECT raw.* EXCLUDE (copies), reason FROM assessed_reports WHERE reason IS NOT NULL
