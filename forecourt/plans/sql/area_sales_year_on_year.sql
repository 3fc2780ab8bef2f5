-- Each latest figure beside the one a year earlier and the moving annual total.
-- uses: upsert_sales_revisions
SELECT area_id, this.sales_month, product, this.sales_value,
       max(other.sales_value) FILTER (datediff('month', other.sales_month, this.sales_month) = 12)
           AS prior_value,
       this.sales_value / nullif(prior_value, 0) AS growth_ratio,
       CASE WHEN count(*) FILTER (datediff('month', other.sales_month, this.sales_month) < 12) = 12
            THEN sum(other.sales_value)
                     FILTER (datediff('month', other.sales_month, this.sales_month) < 12)
       END AS annual_total
FROM upsert_sales_revisions AS this JOIN upsert_sales_revisions AS other USING (area_id, product)
WHERE datediff('month', other.sales_month, this.sales_month) BETWEEN 0 AND 12
GROUP BY area_id, this.sales_month, product, this.sales_value
