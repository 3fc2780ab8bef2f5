-- Each fuel and month of the reports, and whether it has a sales row.
-- uses: monthly_facts, sales_members
SELECT fuelcode, fuel_date,
       if(EXISTS (
           SELECT 1 FROM sales_members AS members
           WHERE members.fuelcode = facts.fuelcode AND members.fuel_date = facts.fuel_date
       ), 'both', 'left_only') AS match_state,
       count(*) AS fact_count
FROM monthly_facts AS facts
GROUP BY fuelcode, fuel_date
