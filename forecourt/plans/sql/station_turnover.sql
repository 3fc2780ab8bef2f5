-- Active, new, returned and lapsed addresses per month.
-- uses: monthly_facts
WITH stations AS (
    SELECT list(DISTINCT fuel_date) AS months
    FROM monthly_facts
    WHERE address <> ''
    GROUP BY address
), calendar AS (
    SELECT unnest(generate_series(min(fuel_date), max(fuel_date), INTERVAL 1 MONTH))::DATE
        AS fuel_date
    FROM monthly_facts
    WHERE address <> ''
), states AS (
    SELECT fuel_date, list_min(months) AS first_month, list_contains(months, fuel_date) AS active,
           list_contains(months, (fuel_date - INTERVAL 1 MONTH)::DATE) AS was_active
    FROM calendar, stations
)
SELECT fuel_date, count(*) FILTER (active) AS active_count,
       count(*) FILTER (first_month = fuel_date) AS new_count,
       count(*) FILTER (active AND NOT was_active AND first_month < fuel_date) AS returned_count,
       count(*) FILTER (was_active AND NOT active) AS lapsed_count
FROM states
GROUP BY fuel_date
