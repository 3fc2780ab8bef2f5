-- Prices by fuel, brand and month, with subtotals.
-- uses: monthly_facts
SELECT (3 - grouping(fuelcode) - grouping(brand) - grouping(fuel_date))::INTEGER AS depth,
       fuelcode, brand, fuel_date, count(*) AS report_count,
       count(DISTINCT address) AS station_count, avg(price) AS avg_price, min(price) AS min_price,
       max(price) AS max_price
FROM monthly_facts
GROUP BY ROLLUP (fuelcode, brand, fuel_date)
HAVING count(*) > 0
