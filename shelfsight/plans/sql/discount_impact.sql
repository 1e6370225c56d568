{fact}
SELECT CASE WHEN discount = 1 THEN 'No Discount' WHEN discount < 1 THEN 'Discount Applied' ELSE 'Above 1' END AS discount_group,
    count(*) AS observations,
    CAST(round(sum(sale_amount) / count(*), 4) AS DECIMAL(38,4)) AS avg_sales,
    CAST(round(sum(sale_amount), 2) AS DECIMAL(38,2)) AS total_sales,
    CAST(round(100.0 * count(*) FILTER (WHERE sale_amount = 0) / count(*), 2) AS DOUBLE) AS zero_sales_pct
FROM fact
GROUP BY 1
