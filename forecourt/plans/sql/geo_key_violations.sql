-- The addresses that break a key of the supplied coordinates.
-- uses: clean_price_reports
SELECT if(address IS NULL, 'null_key', 'repeated_key') AS problem, address,
       count(*) AS dimension_rows,
       (SELECT count(*) FROM clean_price_reports AS facts WHERE facts.address = supplied.address)
           AS fact_rows
FROM address_coords AS supplied
GROUP BY address
HAVING address IS NULL OR count(*) > 1
UNION ALL
SELECT 'missing_key', address, 0, count(*)
FROM clean_price_reports ANTI JOIN address_coords USING (address)
WHERE address IS NOT NULL
GROUP BY address
