-- The current price of each station and fuel.
-- uses: current_updates
SELECT address, fuelcode, update_id, servicestationname, brand, priceupdateddate, price
FROM current_updates
