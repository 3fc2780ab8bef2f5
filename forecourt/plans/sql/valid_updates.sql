-- Each usable update of the live feed, once.
SELECT DISTINCT *
FROM price_updates
WHERE address IS NOT NULL AND fuelcode IS NOT NULL AND priceupdateddate IS NOT NULL
  AND price BETWEEN 50 AND 300 AND isfinite(price)
