-- The sales measures sold at the pump, with their fuel codes.
SELECT *
FROM (
    VALUES ('regular', 'U91'), ('premium_95', 'P95'), ('premium_98', 'P98'),
           ('diesel_premium', 'PDL'), ('diesel_total', 'DL'), ('ethanol_blend', 'E10'),
           ('lpg_auto', 'LPG')
) AS codes(product, fuelcode)
