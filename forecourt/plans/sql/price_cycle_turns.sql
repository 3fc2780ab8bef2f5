-- The peaks and troughs of the weekly price within ten days on each side.
-- uses: rolling_weekly_price
WITH neighbours AS (
    SELECT fuelcode, this.price_day, this.week_price, other.price_day < this.price_day AS earlier,
           sign(round(this.week_price, 6) - round(other.week_price, 6)) AS lead
    FROM rolling_weekly_price AS this JOIN rolling_weekly_price AS other USING (fuelcode)
    WHERE abs(other.price_day - this.price_day) BETWEEN 1 AND 10
), turns AS (
    SELECT fuelcode, price_day,
           CASE WHEN bool_and(lead > 0 OR lead = 0 AND NOT earlier) THEN 'peak'
                WHEN bool_and(lead < 0 OR lead = 0 AND NOT earlier) THEN 'trough' END AS turn_kind,
           week_price
    FROM neighbours
    GROUP BY fuelcode, price_day, week_price
    HAVING count(DISTINCT earlier) = 2 AND turn_kind IS NOT NULL
)
SELECT *,
       (price_day - lag(price_day) OVER (PARTITION BY fuelcode, turn_kind ORDER BY price_day))
           ::INTEGER AS cycle_days
FROM turns
