-- The three cheapest current prices per suburb and fuel.
-- uses: current_updates
SELECT lower(suburb) AS suburb_key, fuelcode,
       row_number() OVER (market ORDER BY price, address)::INTEGER AS price_rank,
       address, brand, price, count(*) OVER market AS station_count
FROM current_updates
WHERE suburb IS NOT NULL
WINDOW market AS (PARTITION BY lower(suburb), fuelcode)
QUALIFY price_rank <= 3
