-- The spread of prices per fuel code and month.
-- uses: monthly_facts
SELECT fuelcode, fuel_date, count(*) AS report_count, avg(price) AS avg_price,
       stddev_samp(price) AS std_price, min(price) AS min_price, quantile_cont(price, 0.25) AS q25,
       quantile_cont(price, 0.5) AS q50, quantile_cont(price, 0.75) AS q75, max(price) AS max_price
FROM monthly_facts
GROUP BY fuelcode, fuel_date
