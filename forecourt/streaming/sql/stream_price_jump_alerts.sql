-- The replacements of a current price that move it by fifteen cents or more.
-- uses: valid_updates
WITH replacements AS (
    SELECT *
    FROM valid_updates
    QUALIFY (priceupdateddate, update_id) = max((priceupdateddate, update_id)) OVER (
        PARTITION BY address, fuelcode ORDER BY published_at, update_id
    )
)
SELECT update_id, address, fuelcode, priceupdateddate, price,
       lag(price) OVER (PARTITION BY address, fuelcode ORDER BY published_at, update_id)
           AS previous_price
FROM replacements
QUALIFY round(abs(price - previous_price), 6) >= 15
