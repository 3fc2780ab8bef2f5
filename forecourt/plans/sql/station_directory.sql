-- Each address with its usual details, its activity and its position.
-- uses: clean_price_reports, usual_station_details, build_geo_dimension
SELECT *
FROM usual_station_details
JOIN (
    SELECT address, min(price_day) AS first_day, max(price_day) AS last_day,
           count(*) AS report_count
    FROM clean_price_reports
    GROUP BY address
) USING (address)
JOIN build_geo_dimension USING (address)
