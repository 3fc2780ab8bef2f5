-- The months of the star, archived before April 2024 and live from then on.
-- uses: monthly_facts, repair_sales_dimension
WITH tiered AS (
    SELECT if(fuel_date < DATE '2024-04-01', 'archive', 'live') AS tier, *
    FROM (
        SELECT fuel_date, address, price, true AS is_fact FROM monthly_facts
        UNION ALL
        SELECT fuel_date, NULL, NULL, false FROM repair_sales_dimension
    )
)
SELECT tier, fuel_date, count(*) FILTER (is_fact) AS fact_count, avg(price) AS avg_price,
       count(*) FILTER (NOT is_fact) AS sales_rows, geo_rows
FROM tiered
JOIN (SELECT tier, count(DISTINCT address) AS geo_rows FROM tiered GROUP BY tier) USING (tier)
GROUP BY tier, fuel_date, geo_rows
