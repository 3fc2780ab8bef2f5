-- Each address's runs of reporting days under one brand.
-- uses: clean_price_reports
WITH days AS (
    SELECT address, price_day, first(brand ORDER BY stated_at DESC, brand) AS brand
    FROM clean_price_reports
    WHERE stated_at IS NOT NULL AND address <> '' AND brand <> ''
    GROUP BY address, price_day
), runs AS (
    SELECT address, brand, min(price_day) AS valid_from, count(*)::INTEGER AS report_days
    FROM (
        SELECT *,
               row_number() OVER (PARTITION BY address ORDER BY price_day)
               - row_number() OVER (PARTITION BY address, brand ORDER BY price_day) AS run
        FROM days
    )
    GROUP BY address, brand, run
)
SELECT address, (row_number() OVER history)::INTEGER AS version_no, brand, valid_from,
       lead(valid_from) OVER history AS valid_to, valid_to IS NULL AS is_current, report_days
FROM runs
WINDOW history AS (PARTITION BY address ORDER BY valid_from)
