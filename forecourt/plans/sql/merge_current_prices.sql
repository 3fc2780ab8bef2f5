-- The board of last reported prices, brought up to date with the feed.
-- uses: clean_price_reports, current_updates
WITH board AS (
    SELECT address, fuelcode, price AS old_price, stated_at
    FROM clean_price_reports
    WHERE address IS NOT NULL AND fuelcode IS NOT NULL AND stated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY address, fuelcode ORDER BY stated_at DESC, price DESC
    ) = 1
), merged AS (
    SELECT *,
           CASE WHEN stated_at IS NULL THEN 'inserted'
                WHEN priceupdateddate > stated_at THEN 'updated'
                ELSE 'kept' END AS merge_action
    FROM board FULL JOIN current_updates USING (address, fuelcode)
)
SELECT address, fuelcode, if(merge_action = 'kept', old_price, price) AS price,
       if(merge_action = 'kept', stated_at, priceupdateddate) AS price_time, old_price, merge_action
FROM merged
