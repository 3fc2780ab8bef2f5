-- The size, nulls, price statistics and fuel code frequencies of the clean reports.
-- uses: clean_price_reports
WITH reports AS (
    SELECT * EXCLUDE (price_day, stated_at), price_day AS priceupdateddate FROM clean_price_reports
), price AS (
    SELECT count(*)::DOUBLE AS count, avg(price) AS mean, stddev_samp(price) AS std,
           min(price) AS min, quantile_cont(price, 0.25) AS q25, quantile_cont(price, 0.5) AS q50,
           quantile_cont(price, 0.75) AS q75, max(price) AS max
    FROM reports
)
SELECT 'shape' AS section, 'rows' AS metric, count(*)::DOUBLE AS metric_value FROM reports
UNION ALL
SELECT 'nulls', *
FROM (SELECT count(*) - count(COLUMNS(*)) FROM reports) UNPIVOT (figure FOR metric IN (COLUMNS(*)))
UNION ALL
SELECT 'price', * FROM price UNPIVOT INCLUDE NULLS (figure FOR metric IN (COLUMNS(*)))
UNION ALL
SELECT 'fuelcode', fuelcode, count(*) FROM reports WHERE fuelcode IS NOT NULL GROUP BY fuelcode
