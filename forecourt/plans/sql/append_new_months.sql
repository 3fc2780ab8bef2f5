-- The facts, new placeholders and id range of each of two loads, by month.
-- uses: assessed_reports, sales_members
WITH facts AS (
    SELECT if(year(file_month) > 2024, 2, 1) AS load_no, fuelcode, price_value AS price,
           date_trunc('month', coalesce(stated_at, file_month))::DATE AS fuel_date,
           row_number() OVER (ORDER BY load_no) AS id
    FROM assessed_reports
    WHERE reason IS NULL
), placeholders AS (
    SELECT fuel_date, min(load_no) AS load_no
    FROM facts ANTI JOIN sales_members USING (fuelcode, fuel_date)
    WHERE fuelcode IS NOT NULL
    GROUP BY fuelcode, fuel_date
)
SELECT load_no, fuel_date, count(*) AS fact_count, avg(price) AS avg_price,
       (SELECT count(*) FROM placeholders
        WHERE placeholders.load_no = facts.load_no AND placeholders.fuel_date = facts.fuel_date)
           AS new_placeholders,
       min(min(id)) OVER (PARTITION BY load_no) AS first_id,
       max(max(id)) OVER (PARTITION BY load_no) AS last_id
FROM facts
GROUP BY load_no, fuel_date
