-- Each fuel's daily and seven-day mean price.
-- uses: clean_price_reports
SELECT fuelcode, price_day, count(*) AS day_count, avg(price) AS day_price,
       (sum(count(*)) OVER week)::BIGINT AS week_count,
       sum(fsum(price)) OVER week / sum(count(*)) OVER week AS week_price
FROM clean_price_reports
WHERE fuelcode IS NOT NULL AND stated_at IS NOT NULL
GROUP BY fuelcode, price_day
WINDOW week AS (PARTITION BY fuelcode ORDER BY price_day RANGE INTERVAL 6 DAY PRECEDING)
