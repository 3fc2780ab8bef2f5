-- Each valid update with coordinates and sales.
-- uses: valid_updates, usable_places, sales_members
SELECT update_id, address, fuelcode, fuel_date, price,
       coalesce(exact.latitude, rough.latitude) AS latitude,
       coalesce(exact.longitude, rough.longitude) AS longitude,
       CASE WHEN exact.place IS NOT NULL THEN 'address'
            WHEN rough.place IS NOT NULL THEN 'suburb'
            ELSE 'none' END AS match_level,
       coalesce(members.fueltype, 'UNKNOWN') AS fueltype,
       if(members.fueltype IS NULL, 0, sales)::DECIMAL(10, 2) AS sales
FROM (SELECT *, date_trunc('month', priceupdateddate)::DATE AS fuel_date FROM valid_updates)
LEFT JOIN usable_places AS exact ON exact.place = address
LEFT JOIN usable_places AS rough ON rough.place = suburb
LEFT JOIN sales_members AS members USING (fuelcode, fuel_date)
