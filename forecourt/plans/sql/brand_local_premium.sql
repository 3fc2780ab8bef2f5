-- Each brand's prices against other brands' in the same suburb on the same day.
-- uses: clean_price_reports
WITH reports AS (
    SELECT row_number() OVER () AS id, lower(suburb) AS suburb, fuelcode, price_day, brand, price
    FROM clean_price_reports
    WHERE stated_at IS NOT NULL AND suburb <> '' AND brand <> '' AND fuelcode <> ''
), compared AS (
    SELECT own.brand, fuelcode, own.price, avg(rival.price) AS rival_price
    FROM reports AS own JOIN reports AS rival USING (suburb, fuelcode, price_day)
    WHERE rival.brand <> own.brand
    GROUP BY own.id, own.brand, fuelcode, own.price
)
SELECT brand, fuelcode, count(*) AS compared_rows, avg(price) AS avg_price,
       avg(rival_price) AS avg_rival_price, avg_price / avg_rival_price AS price_ratio
FROM compared
GROUP BY brand, fuelcode
