-- The first hundred exported rows.
-- uses: export_clean_csv
SELECT row_number() OVER (
           ORDER BY price_day, servicestationname NULLS FIRST, address NULLS FIRST,
                    suburb NULLS FIRST, postcode NULLS FIRST, brand NULLS FIRST,
                    fuelcode NULLS FIRST, price
       )::INTEGER - 1 AS row_index,
       servicestationname, address, suburb, postcode, brand, fuelcode, price_day, price
FROM export_clean_csv
QUALIFY row_index < 100
