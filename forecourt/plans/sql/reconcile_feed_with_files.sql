-- Station days in the monthly files, the live feed or both, per fuel and month.
-- uses: clean_price_reports, valid_updates
WITH days AS (
    SELECT address, fuelcode, price_day, avg(file_price) AS in_files, avg(feed_price) AS in_feed
    FROM (
        SELECT address, fuelcode, price_day, price AS file_price
        FROM clean_price_reports
        WHERE address IS NOT NULL AND fuelcode IS NOT NULL AND stated_at IS NOT NULL
        UNION ALL BY NAME
        SELECT address, fuelcode, priceupdateddate::DATE AS price_day, price AS feed_price
        FROM valid_updates
    )
    GROUP BY ALL
)
SELECT fuelcode, date_trunc('month', price_day)::DATE AS fuel_date,
       count(*) - count(in_feed) AS file_only_days, count(*) - count(in_files) AS feed_only_days,
       count(in_feed + in_files) AS shared_days,
       count(*) FILTER (round(abs(in_feed - in_files), 6) > 5) AS disagreeing_days,
       avg(in_feed - in_files) AS avg_feed_excess
FROM days
GROUP BY ALL
