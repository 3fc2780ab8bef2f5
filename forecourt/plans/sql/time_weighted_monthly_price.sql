-- Monthly mean prices weighted by the time in force.
-- uses: valid_updates
WITH periods AS (
    SELECT address, fuelcode, price, priceupdateddate AS since,
           lead(priceupdateddate) OVER (
               PARTITION BY address, fuelcode ORDER BY priceupdateddate, update_id
           ) AS until
    FROM valid_updates
), pieces AS (
    SELECT *,
           datediff('microsecond', greatest(since, month), least(until, month + INTERVAL 1 MONTH))
               / 3.6e9 AS hours
    FROM (
        SELECT *, unnest(range(date_trunc('month', since), until, INTERVAL 1 MONTH)) AS month
        FROM periods
    )
)
SELECT address, fuelcode, month::DATE AS fuel_date, sum(hours) AS held_hours,
       sum(price * hours) / sum(hours) AS weighted_price
FROM pieces
WHERE hours > 0
GROUP BY ALL
