-- The export as read back.
-- uses: clean_price_reports
-- leaves out: priceupdateddate
SELECT nullif(servicestationname, '') AS servicestationname, nullif(address, '') AS address,
       nullif(suburb, '') AS suburb, postcode, nullif(brand, '') AS brand,
       nullif(fuelcode, '') AS fuelcode, price, price_day
FROM clean_price_reports
