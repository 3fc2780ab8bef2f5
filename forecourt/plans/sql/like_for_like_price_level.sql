-- Day levels and station offsets fitted in turn, ten times.
-- uses: valid_updates
WITH RECURSIVE observations AS (
    SELECT address, fuelcode, priceupdateddate::DATE AS price_day, avg(price) AS price
    FROM valid_updates
    GROUP BY ALL
), levels(pass, fuelcode, price_day, station_count, plain_price, price_level) AS (
    SELECT 1, fuelcode, price_day, count(*), avg(price), avg(price) FROM observations GROUP BY ALL
    UNION ALL
    SELECT pass + 1, fuelcode, price_day, count(*), avg(price), avg(price - station_offset)
    FROM (
        SELECT *, avg(price - price_level) OVER (PARTITION BY address, fuelcode) AS station_offset
        FROM observations JOIN levels USING (fuelcode, price_day)
        WHERE pass < 10
    )
    GROUP BY pass, fuelcode, price_day
)
SELECT * EXCLUDE (pass) FROM levels WHERE pass = 10
