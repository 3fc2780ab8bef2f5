-- The clean reports, with null details taken from the brand in force or the usual values.
-- uses: clean_price_reports, usual_station_details, station_brand_history
-- leaves out: priceupdateddate
SELECT reports.* REPLACE (
           coalesce(reports.suburb, usual.suburb) AS suburb,
           coalesce(reports.postcode, usual.postcode) AS postcode,
           coalesce(reports.brand, history.brand, usual.brand) AS brand
       ),
       (reports.suburb IS NULL AND usual.suburb IS NOT NULL)::INTEGER
       + (reports.postcode IS NULL AND usual.postcode IS NOT NULL)::INTEGER
       + (reports.brand IS NULL AND usual.brand IS NOT NULL)::INTEGER AS filled_fields
FROM clean_price_reports AS reports
LEFT JOIN usual_station_details AS usual ON usual.address = reports.address
LEFT JOIN station_brand_history AS history
    ON history.address = reports.address
    AND (price_day >= valid_from OR version_no = 1)
    AND (price_day < valid_to OR is_current)
