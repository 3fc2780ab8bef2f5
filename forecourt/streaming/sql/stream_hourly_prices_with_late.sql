-- Hourly counts of timely and late updates, and the timely ones' mean price.
-- uses: valid_updates
SELECT fuelcode, date_trunc('hour', priceupdateddate) AS hour_start,
       count(*) FILTER (NOT late) AS on_time_count, count(*) FILTER (late) AS late_count,
       avg(price) FILTER (NOT late) AS avg_price
FROM (SELECT *, published_at > priceupdateddate + INTERVAL 24 HOUR AS late FROM valid_updates)
GROUP BY ALL
