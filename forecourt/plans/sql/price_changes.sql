-- The updates whose price differs from the one before.
-- uses: valid_updates
SELECT update_id, address, fuelcode, priceupdateddate, price,
       lag(price) OVER series AS previous_price, lag(priceupdateddate) OVER series AS previous_time,
       price - previous_price AS price_change
FROM valid_updates
WINDOW series AS (PARTITION BY address, fuelcode ORDER BY priceupdateddate, update_id)
QUALIFY price <> previous_price
