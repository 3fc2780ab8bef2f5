-- Reports more than three interquartile ranges beyond their group's quartiles.
-- uses: monthly_facts, price_distribution_by_month
SELECT address, fuelcode, price_day, price, q25, q75, if(price < q25, 'low', 'high') AS side
FROM monthly_facts JOIN price_distribution_by_month USING (fuelcode, fuel_date)
WHERE greatest(q25 - price, price - q75) - 3 * (q75 - q25) > 0.000001
