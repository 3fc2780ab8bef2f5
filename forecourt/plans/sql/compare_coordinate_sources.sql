-- How far each supplied position lies from the gazetteer's.
-- uses: usable_places
WITH supplied AS (
    SELECT *
    FROM address_coords
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND isfinite(latitude + longitude)
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY latitude, longitude) = 1
)
SELECT supplied.*, listed.latitude AS gazetteer_latitude, listed.longitude AS gazetteer_longitude,
       2 * 6371 * asin(least(1, sqrt(
           sin(radians(listed.latitude - supplied.latitude) / 2) ** 2
           + cos(radians(supplied.latitude)) * cos(radians(listed.latitude))
             * sin(radians(listed.longitude - supplied.longitude) / 2) ** 2
       ))) AS distance_km,
       distance_km > 0.5 AS is_misplaced
FROM supplied JOIN usable_places AS listed ON place = address
