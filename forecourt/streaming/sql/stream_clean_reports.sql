-- Streaming gives the same rows as cleaning the whole table.
-- uses: clean_price_reports
-- leaves out: priceupdateddate
SELECT * FROM clean_price_reports
