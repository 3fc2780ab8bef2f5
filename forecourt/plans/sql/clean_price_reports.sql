-- The clean reports.
-- uses: assessed_reports
-- leaves out: priceupdateddate
SELECT servicestationname, address, suburb,
       CASE WHEN postcode ~ '^\d{1,9}(\.0)?$' THEN try_cast(postcode AS INTEGER) END AS postcode,
       brand, fuelcode, price_value AS price, source_file,
       coalesce(stated_at::DATE, file_month) AS price_day,
       stated_at
FROM assessed_reports
WHERE reason IS NULL
