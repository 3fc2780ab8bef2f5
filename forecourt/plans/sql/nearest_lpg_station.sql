-- The nearest other station that sells LPG.
-- uses: valid_updates, usable_places, place_distances
WITH sellers AS (
    SELECT * FROM place_distances
    WHERE other IN (SELECT address FROM valid_updates WHERE fuelcode = 'LPG')
)
SELECT address, other AS nearest_address, km AS distance_km
FROM (SELECT DISTINCT address FROM valid_updates JOIN usable_places ON place = address)
LEFT JOIN sellers USING (address)
QUALIFY row_number() OVER (PARTITION BY address ORDER BY round(km, 6), other) = 1
