-- Monthly prices per quarter-degree cell.
-- uses: monthly_facts, build_geo_dimension
SELECT floor(4 * latitude)::INTEGER AS cell_lat, floor(4 * longitude)::INTEGER AS cell_lon,
       fuelcode, fuel_date, count(*) AS report_count, count(DISTINCT address) AS station_count,
       avg(price) AS avg_price, min(price) AS min_price
FROM monthly_facts JOIN build_geo_dimension USING (address)
WHERE fuelcode IS NOT NULL AND match_level <> 'none'
GROUP BY ALL
