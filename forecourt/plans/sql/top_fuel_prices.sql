-- The ten fuel codes with the highest mean price.
-- uses: clean_price_reports
SELECT row_number() OVER (ORDER BY round(avg(price), 9) DESC, fuelcode NULLS LAST)::INTEGER
           AS price_rank,
       fuelcode, avg(price) AS avg_price, count(*) AS report_count,
       sum(count(*)) OVER ()::BIGINT AS total_rows
FROM clean_price_reports
GROUP BY fuelcode
QUALIFY price_rank <= 10
