-- The sales members and a placeholder for each orphan key.
-- uses: sales_members, sales_key_coverage
SELECT * FROM sales_members
UNION ALL
SELECT fuelcode, fuel_date, 'UNKNOWN', 0::DECIMAL(10, 2)
FROM sales_key_coverage
WHERE match_state = 'left_only' AND fuelcode IS NOT NULL
