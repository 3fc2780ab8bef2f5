-- Each distinct report, typed, with the reason for dropping it if there is one.
-- uses: stripped_reports, source_file_months
SELECT reports.*,
       file_month,
       coalesce(priceupdateddate, '') = '' AS undated,
       CASE WHEN replace(price, ',', '') ~ '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'
            THEN try_cast(replace(price, ',', '') AS DOUBLE) END AS price_value,
       CASE WHEN priceupdateddate ~ '^\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$'
                 AND priceupdateddate >= '0001'
            THEN try_cast(priceupdateddate AS TIMESTAMP) END AS stated_at,
       CASE WHEN price_value IS NULL OR price_value NOT BETWEEN 50 AND 300 THEN 'bad_price'
            WHEN NOT undated AND stated_at IS NULL THEN 'bad_date'
            WHEN undated AND file_month IS NULL THEN 'no_file_month'
            WHEN servicestationname IS NULL THEN 'no_station' END AS reason
FROM stripped_reports AS reports
JOIN source_file_months AS files ON files.source_file = reports.raw.source_file
