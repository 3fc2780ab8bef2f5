-- The haversine distance between every two different places.
-- uses: usable_places
SELECT here.place AS address, there.place AS other,
       2 * 6371 * asin(least(1, sqrt(
           sin(radians(there.latitude - here.latitude) / 2) ** 2
           + cos(radians(here.latitude)) * cos(radians(there.latitude))
             * sin(radians(there.longitude - here.longitude) / 2) ** 2
       ))) AS km
FROM usable_places AS here JOIN usable_places AS there ON here.place <> there.place
