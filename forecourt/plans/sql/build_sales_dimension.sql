-- National sales per pump fuel and month, gaps filled with the product's mean.
-- uses: product_codes
WITH cells AS (
    SELECT try_strptime(sales_month, '%b %Y') AS month, product,
           try_cast(regexp_extract(
               replace(regexp_replace(
                   cell, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'
               ), ',', ''),
               '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'
           ) AS DOUBLE) AS number,
           if(isfinite(number), number, NULL) AS figure
    FROM product_sales UNPIVOT INCLUDE NULLS (cell FOR product IN (* EXCLUDE (sales_month)))
    WHERE sales_month ~ '^[A-Za-z]{3} 202[45]$' AND month IS NOT NULL
)
SELECT strftime(month, '%m-%Y') AS sales_month, product,
       coalesce(figure, avg(figure) OVER (PARTITION BY product)) AS sales_value, fuelcode
FROM cells JOIN product_codes USING (product)
