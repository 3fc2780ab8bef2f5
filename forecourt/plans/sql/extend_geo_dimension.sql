-- The supplied coordinates, completed from the gazetteer.
-- uses: build_geo_dimension
WITH supplied AS (
    SELECT address,
           min([latitude, longitude]) FILTER (
               abs(latitude) <= 90 AND abs(longitude) <= 180 AND isfinite(latitude + longitude)
           ) AS own
    FROM address_coords
    WHERE address IS NOT NULL
    GROUP BY address
)
SELECT address, coalesce(own[1], latitude) AS latitude, coalesce(own[2], longitude) AS longitude,
       CASE WHEN own IS NOT NULL THEN 'kept'
            WHEN supplied.address IS NULL THEN 'inserted'
            WHEN located.latitude IS NOT NULL THEN 'updated'
            ELSE 'unresolved' END AS merge_action
FROM supplied FULL JOIN build_geo_dimension AS located USING (address)
