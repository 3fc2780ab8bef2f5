-- Price statistics per brand and fuel in seven-day windows that start each midnight.
-- uses: valid_updates
SELECT priceupdateddate::DATE - days_back::INTEGER AS window_start, brand, fuelcode,
       count(*) AS update_count, avg(price) AS avg_price, min(price) AS min_price,
       max(price) AS max_price
FROM (SELECT *, unnest(range(7)) AS days_back FROM valid_updates)
GROUP BY ALL
