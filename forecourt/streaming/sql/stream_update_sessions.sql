-- Each address's bursts of updates no more than thirty minutes apart.
-- uses: valid_updates
WITH marked AS (
    SELECT *,
           priceupdateddate > INTERVAL 30 MINUTE + lag(priceupdateddate) OVER (
               PARTITION BY address ORDER BY priceupdateddate, update_id
           ) AS opens
    FROM valid_updates
), numbered AS (
    SELECT *,
           count(*) FILTER (opens) OVER (PARTITION BY address ORDER BY priceupdateddate, update_id)
               AS session_no
    FROM marked
)
SELECT address, min(priceupdateddate) AS session_start, max(priceupdateddate) AS session_end,
       count(*) AS update_count, count(DISTINCT fuelcode)::INTEGER AS fuel_count
FROM numbered
GROUP BY address, session_no
