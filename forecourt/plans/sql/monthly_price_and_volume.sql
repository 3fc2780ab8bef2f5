-- Each sales member beside the prices of its fuel and month.
-- uses: repair_sales_dimension, load_star_schema
SELECT members.*, count(price) AS report_count, count(DISTINCT address) AS station_count,
       count(DISTINCT address) FILTER (latitude IS NOT NULL) AS located_count,
       avg(price) AS avg_price, avg(price) * members.sales / 100 AS spend_millions
FROM repair_sales_dimension AS members LEFT JOIN load_star_schema USING (fuelcode, fuel_date)
GROUP BY members.fuelcode, members.fuel_date, members.fueltype, members.sales
