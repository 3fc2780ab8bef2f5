-- Each cell of each distinct area sheet row with a readable month, as a number.
WITH sheets AS (
    SELECT *, row_number() OVER () AS sheet_row
    FROM (SELECT *, count(*) AS copies FROM area_sales GROUP BY ALL)
    WHERE sales_month ~ '^[A-Za-z]{3} \d{4}$' AND year(try_strptime(sales_month, '%b %Y')) > 0
)
SELECT sheet_row, copies, area_id, published_on,
       try_strptime(sales_month, '%b %Y')::DATE AS sales_month, product,
       try_cast(regexp_extract(
           replace(regexp_replace(
               cell, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'
           ), ',', ''),
           '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'
       ) AS DOUBLE) AS number,
       if(isfinite(number), number, NULL) AS sales_value
FROM sheets UNPIVOT INCLUDE NULLS (
    cell FOR product IN (* EXCLUDE (sheet_row, copies, area_id, published_on, sales_month))
)
