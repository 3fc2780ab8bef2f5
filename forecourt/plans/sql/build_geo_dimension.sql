-- Each address placed exactly, by its first known suburb, or not at all.
-- uses: clean_price_reports, usable_places
WITH choices AS (
    SELECT address, latitude, longitude, 'address' AS match_level, 1 AS preference, place
    FROM clean_price_reports JOIN usable_places ON place = address
    UNION
    SELECT address, latitude, longitude, 'suburb', 2, place
    FROM clean_price_reports JOIN usable_places ON place = suburb
    UNION
    SELECT address, NULL, NULL, 'none', 3, NULL FROM clean_price_reports
)
SELECT address, latitude, longitude, match_level
FROM choices
WHERE address IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY address ORDER BY preference, place) = 1
