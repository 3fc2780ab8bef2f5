-- The latest valid update of each station and fuel.
-- uses: valid_updates
SELECT *
FROM valid_updates
QUALIFY row_number() OVER (
    PARTITION BY address, fuelcode ORDER BY priceupdateddate DESC, update_id DESC
) = 1
