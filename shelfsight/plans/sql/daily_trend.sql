{fact}
SELECT dt, count(*) AS observations, count(*) FILTER (WHERE stockout_flag) AS stockout_observations,
    CAST(round(sum(sale_amount), 2) AS DECIMAL(38,2)) AS total_sales,
    CAST(round(sum(sale_amount) / count(*), 4) AS DECIMAL(38,4)) AS avg_sales_per_observation,
    sum(total_stockout_hours) AS total_stockout_hours,
    CAST(round(100.0 * count(*) FILTER (WHERE stockout_flag) / count(*), 2) AS DOUBLE) AS stockout_rate_pct,
    count(*) FILTER (WHERE sale_amount = 0) AS zero_sales_observations
FROM fact
GROUP BY dt
