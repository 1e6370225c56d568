{fact},
per_product AS (
    SELECT product_id, count(*) AS observations,
        CAST(round(sum(sale_amount) / count(*), 4) AS DECIMAL(38,4)) AS avg_daily_demand,
        CAST(round(100.0 * count(*) FILTER (WHERE stockout_flag) / count(*), 2) AS DOUBLE) AS stockout_rate_pct,
        CAST(round(sum(sale_amount), 2) AS DECIMAL(38,2)) AS total_sales,
        sum(total_stockout_hours) AS total_stockout_hours,
        CAST(round(100.0 * count(*) FILTER (WHERE sale_amount = 0) / count(*), 2) AS DOUBLE) AS zero_sales_pct
    FROM fact GROUP BY 1
),
score_parts AS (
    SELECT *,
        2 * (rank() OVER (ORDER BY avg_daily_demand) - 1)
        + 2 * (rank() OVER (ORDER BY stockout_rate_pct) - 1)
        + (rank() OVER (ORDER BY total_sales) - 1) AS num,
        5 * (count(*) OVER () - 1) AS den
    FROM per_product
),
scored AS (
    SELECT product_id, observations, avg_daily_demand, stockout_rate_pct, total_sales, total_stockout_hours,
        zero_sales_pct,
        CASE WHEN den = 0 THEN 0.0
             ELSE CAST(floor((num * 20000 + den) / (2 * den)) AS DOUBLE) / 10000 END AS replenishment_risk_score
    FROM score_parts
)
SELECT * FROM scored ORDER BY replenishment_risk_score DESC, product_id LIMIT 20
