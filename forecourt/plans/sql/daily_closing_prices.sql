-- Each day's last price, carried for up to thirty days.
-- uses: valid_updates
SELECT address, fuelcode, priceupdateddate::DATE + age::INTEGER AS price_day, price,
       age::INTEGER AS age_days
FROM (SELECT *, unnest(range(31)) AS age FROM valid_updates)
WHERE price_day <= (SELECT max(priceupdateddate)::DATE FROM valid_updates)
QUALIFY row_number() OVER (
    PARTITION BY address, fuelcode, price_day ORDER BY priceupdateddate DESC, update_id DESC
) = 1
