-- Published totals that differ from the sum of their components.
-- uses: area_sales_cells
WITH totals(total_name, components) AS (
    VALUES ('gasoline_total', ['regular', 'premium_95', 'premium_98', 'ethanol_blend']),
           ('jet_total', ['jet_domestic', 'jet_international']),
           ('lpg_total', ['lpg_auto', 'lpg_other'])
)
SELECT area_id, published_on, sales_month, total_name,
       max(sales_value) FILTER (product = total_name) AS stated_total,
       sum(sales_value) FILTER (product <> total_name) AS component_sum
FROM area_sales_cells JOIN totals ON product = total_name OR list_contains(components, product)
GROUP BY sheet_row, area_id, published_on, sales_month, total_name
HAVING count(sales_value) = count(*) AND round(abs(stated_total - component_sum), 9) > 0.25
