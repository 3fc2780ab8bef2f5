-- Spells of more than fourteen days without an update.
-- uses: valid_updates
SELECT address, priceupdateddate AS gap_start,
       lead(priceupdateddate) OVER (PARTITION BY address ORDER BY priceupdateddate) AS gap_end,
       datediff('microsecond', gap_start, coalesce(gap_end, max(priceupdateddate) OVER ()))
           / 86400e6 AS gap_days
FROM (SELECT DISTINCT address, priceupdateddate FROM valid_updates)
QUALIFY gap_days > 14
