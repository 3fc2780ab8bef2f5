-- Exactly located addresses chained by hops of at most two kilometres.
-- uses: build_geo_dimension, place_distances
WITH RECURSIVE stations AS (
    SELECT address FROM build_geo_dimension WHERE match_level = 'address'
), links AS (
    SELECT address, other FROM place_distances
    WHERE km <= 2 AND address IN (FROM stations) AND other IN (FROM stations)
), reach(address, other) AS (
    SELECT address, address FROM stations
    UNION
    SELECT reach.address, links.other FROM reach JOIN links ON links.address = reach.other
)
SELECT address, min(other) AS market_key, count(*) AS market_size,
       (SELECT count(*) FROM links WHERE links.address = reach.address) AS neighbour_count
FROM reach
GROUP BY address
