{fact}
SELECT holiday_flag, count(*) AS observations,
    sum(total_stockout_hours) AS total_stockout_hours,
    CAST(round(sum(total_stockout_hours)::DECIMAL(38,4) / count(*), 4) AS DECIMAL(38,4)) AS avg_stockout_hours,
    CAST(round(100.0 * count(*) FILTER (WHERE stockout_flag) / count(*), 2) AS DOUBLE) AS stockout_rate_pct,
    CAST(round(sum(sale_amount) / count(*), 4) AS DECIMAL(38,4)) AS avg_sales
FROM fact
GROUP BY 1
