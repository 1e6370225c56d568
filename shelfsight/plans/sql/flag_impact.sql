{fact},
flags AS (
    SELECT 'holiday_flag' AS flag_name, holiday_flag AS flag_value, sale_amount FROM fact
    UNION ALL
    SELECT 'activity_flag', activity_flag, sale_amount FROM fact
)
SELECT flag_name, flag_value, count(*) AS observations,
    CAST(round(sum(sale_amount) / count(*), 4) AS DECIMAL(38,4)) AS avg_sales,
    CAST(round(sum(sale_amount), 2) AS DECIMAL(38,2)) AS total_sales,
    CAST(round(100.0 * count(*) FILTER (WHERE sale_amount = 0) / count(*), 2) AS DOUBLE) AS zero_sales_pct
FROM flags
GROUP BY 1, 2
