-- The stored facts with their dimensions.
-- uses: monthly_facts, repair_sales_dimension, build_geo_dimension
-- leaves out: station_tracking_id
SELECT servicestationname, address, suburb, postcode, brand, fuelcode, fuel_date,
       price_day AS priceupdateddate, price, fueltype, sales,
       latitude::VARCHAR::DECIMAL(9, 6) AS latitude, longitude::VARCHAR::DECIMAL(9, 6) AS longitude
FROM monthly_facts
LEFT JOIN repair_sales_dimension USING (fuelcode, fuel_date)
LEFT JOIN build_geo_dimension USING (address)
