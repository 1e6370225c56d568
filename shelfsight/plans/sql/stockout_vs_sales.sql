{fact}
SELECT stockout_flag, count(*) AS observations,
    CAST(round(sum(sale_amount) / count(*), 4) AS DECIMAL(38,4)) AS avg_sales,
    count(*) FILTER (WHERE sale_amount = 0) AS zero_sales_observations,
    CAST(round(100.0 * count(*) FILTER (WHERE sale_amount = 0) / count(*), 2) AS DOUBLE) AS zero_sales_pct
FROM fact
GROUP BY 1
