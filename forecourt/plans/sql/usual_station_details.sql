-- The commonest value of each detail of an address; of equally common ones, the smallest.
-- uses: clean_price_reports
WITH counted AS (
    SELECT address, servicestationname, suburb, postcode, brand,
           count(servicestationname) OVER (PARTITION BY address, servicestationname) AS names,
           count(suburb) OVER (PARTITION BY address, suburb) AS suburbs,
           count(postcode) OVER (PARTITION BY address, postcode) AS postcodes,
           count(brand) OVER (PARTITION BY address, brand) AS brands
    FROM (
        SELECT address, postcode, nullif(servicestationname, '') AS servicestationname,
               nullif(suburb, '') AS suburb, nullif(brand, '') AS brand
        FROM clean_price_reports
    )
    WHERE address <> ''
)
SELECT address,
       first(servicestationname ORDER BY names DESC, servicestationname) AS servicestationname,
       first(suburb ORDER BY suburbs DESC, suburb) AS suburb,
       first(postcode ORDER BY postcodes DESC, postcode) AS postcode,
       first(brand ORDER BY brands DESC, brand) AS brand
FROM counted
GROUP BY address
