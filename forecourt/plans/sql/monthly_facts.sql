-- The clean reports with their month.
-- uses: clean_price_reports
SELECT *, date_trunc('month', price_day)::DATE AS fuel_date FROM clean_price_reports
