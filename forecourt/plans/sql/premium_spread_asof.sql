-- Each premium update beside the regular price in force.
-- uses: valid_updates
WITH regular AS (
    SELECT address, priceupdateddate AS regular_time, arg_max(price, update_id) AS regular_price
    FROM valid_updates
    WHERE fuelcode = 'U91'
    GROUP BY ALL
)
SELECT update_id, premium.address, priceupdateddate, price, regular_price, regular_time,
       price - regular_price AS spread
FROM (SELECT * FROM valid_updates WHERE fuelcode = 'P98') AS premium
ASOF LEFT JOIN regular ON premium.address = regular.address AND priceupdateddate >= regular_time
