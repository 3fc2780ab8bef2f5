-- One row per sheet row and product.
-- uses: area_sales_cells
SELECT area_id, published_on, sales_month, product, sales_value
FROM (SELECT *, unnest(range(copies)) FROM area_sales_cells)
