-- The latest and the original figure per area, month and product.
-- uses: area_sales_cells
SELECT area_id, sales_month, product,
       first(sales_value ORDER BY published_on DESC, sales_value DESC) AS sales_value,
       max(published_on) AS published_on,
       first(sales_value ORDER BY published_on, sales_value DESC) AS original_value,
       count(DISTINCT published_on)::INTEGER AS editions
FROM area_sales_cells
WHERE sales_value IS NOT NULL
GROUP BY area_id, sales_month, product
