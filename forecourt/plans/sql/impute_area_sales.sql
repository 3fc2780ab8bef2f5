-- The pump fuels' latest figures of 2024 and 2025, gaps filled with the area's mean.
-- uses: area_sales_cells, upsert_sales_revisions, product_codes
SELECT area_id, sales_month, fuelcode, product,
       coalesce(latest.sales_value, avg(latest.sales_value) OVER series) AS sales_value,
       latest.sales_value IS NULL AND count(latest.sales_value) OVER series > 0 AS imputed
FROM (SELECT DISTINCT area_id, sales_month, product FROM area_sales_cells)
JOIN product_codes USING (product)
LEFT JOIN upsert_sales_revisions AS latest USING (area_id, sales_month, product)
WHERE year(sales_month) IN (2024, 2025)
WINDOW series AS (PARTITION BY area_id, product)
