-- Monthly prices by fuel family, with the reports that each dimension says something about.
-- uses: load_star_schema
SELECT CASE WHEN fuelcode IN ('U91', 'P95', 'P98', 'E10', 'E85') THEN 'petrol'
            WHEN fuelcode IN ('DL', 'PDL', 'B20') THEN 'diesel'
            WHEN fuelcode IN ('LPG', 'CNG') THEN 'gas'
            ELSE 'other' END AS fuel_family,
       fuel_date, count(*) AS report_count, avg(price) AS avg_price,
       count(latitude) AS located_reports, count(*) FILTER (sales > 0) AS reports_with_sales
FROM load_star_schema
GROUP BY ALL
