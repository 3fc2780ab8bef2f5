-- The distinct, non-empty raw reports with white space stripped, and the row as it came.
SELECT regexp_replace(
           COLUMNS(* EXCLUDE (copies)),
           '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'
       ),
       copies,
       counted AS raw
FROM (SELECT *, count(*) AS copies FROM price_reports GROUP BY ALL) AS counted
WHERE coalesce(
    servicestationname, address, suburb, postcode, brand, fuelcode, priceupdateddate, price
) IS NOT NULL
