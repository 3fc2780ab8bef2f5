-- The reports rejected for their price or date, judged again with more forms accepted.
-- uses: assessed_reports
WITH reread AS (
    SELECT raw, reason AS old_reason, file_month,
           CASE WHEN price ~ '^\d+(\.\d+)?c$' THEN try_cast(price[:-2] AS DOUBLE)
                WHEN price ~ '^\$\d+(\.\d+)?$' THEN round(try_cast(price[2:] AS DOUBLE) * 100, 9)
                ELSE price_value END AS cents,
           CASE WHEN priceupdateddate ~ '^\d\d/\d\d/\d{4}( ([01]?\d|2[0-3]):[0-5]\d)?$'
                     AND priceupdateddate[7:10] <> '0000'
                THEN try_strptime(priceupdateddate, ['%d/%m/%Y', '%d/%m/%Y %H:%M'])
                WHEN priceupdateddate ~ '^\d{5}(\.\d+)?$'
                THEN TIMESTAMP '1899-12-30'
                     + to_seconds(round(priceupdateddate::DECIMAL(28, 20) * 86400)::BIGINT)
                ELSE stated_at END AS moment,
           CASE WHEN cents IS NULL OR cents NOT BETWEEN 50 AND 300 THEN 'bad_price'
                WHEN NOT undated AND moment IS NULL THEN 'bad_date'
                WHEN undated AND file_month IS NULL THEN 'no_file_month'
                WHEN servicestationname IS NULL THEN 'no_station' END AS new_reason
    FROM assessed_reports
    WHERE reason IN ('bad_price', 'bad_date')
)
SELECT raw.source_file, raw.address, raw.fuelcode, raw.priceupdateddate AS raw_date,
       raw.price AS raw_price, old_reason, new_reason,
       if(new_reason IS NULL, coalesce(moment::DATE, file_month), NULL) AS price_day,
       if(new_reason IS NULL, moment, NULL) AS stated_at,
       if(new_reason IS NULL, cents, NULL) AS price
FROM reread
