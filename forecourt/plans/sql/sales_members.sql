-- The sales dimension in the star's form, without placeholders.
-- uses: build_sales_dimension
SELECT fuelcode, strptime(sales_month, '%m-%Y')::DATE AS fuel_date, product AS fueltype,
       round(sales_value::DECIMAL(24, 9), 2)::DECIMAL(10, 2) AS sales
FROM build_sales_dimension
