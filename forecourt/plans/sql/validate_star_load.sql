-- The star's constraints, checked on a load that uses the supplied coordinates.
-- uses: monthly_facts, sales_members
WITH sales AS (
    SELECT *, count(*) OVER (PARTITION BY fuelcode, fuel_date) AS copies FROM sales_members
), geo AS (
    SELECT *, count(address) OVER (PARTITION BY address) AS copies FROM address_coords
), checks(check_name, checked_rows, violations) AS (
    SELECT 'sales_key_unique', count(*), count(*) FILTER (copies > 1) FROM sales
    UNION ALL
    SELECT 'sales_type_filled', count(*), count(*) - count(fueltype) FROM sales
    UNION ALL
    SELECT 'geo_key_unique', count(*), count(*) FILTER (copies > 1) FROM geo
    UNION ALL
    SELECT 'geo_key_filled', count(*), count(*) - count(address) FROM geo
    UNION ALL
    SELECT 'fact_sales_key', (SELECT count(*) FROM monthly_facts), count(fuelcode)
    FROM monthly_facts ANTI JOIN sales USING (fuelcode, fuel_date)
    UNION ALL
    SELECT 'fact_geo_key', (SELECT count(*) FROM monthly_facts), count(address)
    FROM monthly_facts ANTI JOIN geo USING (address)
)
SELECT *, violations = 0 AS passed FROM checks
