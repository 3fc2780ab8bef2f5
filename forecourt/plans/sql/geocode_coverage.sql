-- Addresses and reports per postcode and match level.
-- uses: clean_price_reports, build_geo_dimension
SELECT postcode, match_level, count(DISTINCT address) AS address_count, count(*) AS fact_count,
       count(*) / sum(count(*)) OVER (PARTITION BY postcode) AS fact_share
FROM clean_price_reports JOIN build_geo_dimension USING (address)
GROUP BY postcode, match_level
