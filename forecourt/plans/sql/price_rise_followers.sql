-- Sharp rises that another local station follows within a week, per pair of brands.
-- uses: valid_updates, price_changes
WITH rises AS (
    SELECT valid_updates.*, lower(suburb) AS suburb_key,
           count(*) OVER (PARTITION BY brand) AS brand_rises
    FROM valid_updates JOIN price_changes USING (update_id)
    WHERE round(price_change, 6) >= 10 AND brand IS NOT NULL AND suburb IS NOT NULL
)
SELECT leader.brand AS leader_brand, follower.brand AS follower_brand,
       count(DISTINCT leader.update_id) AS followed_rises, leader.brand_rises AS leader_rises,
       followed_rises / leader_rises AS follow_rate
FROM rises AS leader JOIN rises AS follower USING (suburb_key, fuelcode)
WHERE follower.address <> leader.address
  AND follower.priceupdateddate > leader.priceupdateddate
  AND follower.priceupdateddate <= leader.priceupdateddate + INTERVAL 168 HOUR
GROUP BY leader.brand, follower.brand, leader.brand_rises
