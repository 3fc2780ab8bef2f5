-- The shape and null counts of the raw reports.
WITH nulls AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM price_reports)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count
)
SELECT column_name,
       list_position(
           ['servicestationname', 'address', 'suburb', 'postcode', 'brand', 'fuelcode',
            'priceupdateddate', 'price', 'source_file'],
           column_name
       ) AS column_no,
       'string' AS data_type,
       (SELECT count(*) FROM price_reports) AS row_count,
       9 AS column_count,
       null_count
FROM nulls
