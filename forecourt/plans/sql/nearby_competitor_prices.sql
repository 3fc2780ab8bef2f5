-- Each current price beside those within five kilometres.
-- uses: current_updates, usable_places, place_distances
WITH rivals AS (
    SELECT near.address, fuelcode, price AS rival_price
    FROM place_distances AS near JOIN current_updates AS rival ON rival.address = near.other
    WHERE km <= 5
)
SELECT address, fuelcode, price, count(rival_price) AS rival_count,
       count(*) FILTER (rival_price < price) AS cheaper_count,
       avg(rival_price) AS avg_rival_price, min(rival_price) AS min_rival_price
FROM current_updates LEFT JOIN rivals USING (address, fuelcode)
WHERE address IN (SELECT place FROM usable_places)
GROUP BY address, fuelcode, price
