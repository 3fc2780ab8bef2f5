-- The monthly price index weighted by sales.
-- uses: price_distribution_by_month, repair_sales_dimension
WITH months AS (
    SELECT fuel_date, count(*)::INTEGER AS fuel_count, sum(sales)::DOUBLE AS total_sales,
           sum(avg_price * sales) / sum(sales) AS weighted_price
    FROM price_distribution_by_month JOIN repair_sales_dimension USING (fuelcode, fuel_date)
    WHERE sales > 0
    GROUP BY fuel_date
)
SELECT *, 100 * weighted_price / first(weighted_price) OVER (ORDER BY fuel_date) AS price_index
FROM months
