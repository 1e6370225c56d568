{fact}
SELECT CASE WHEN precpt = 0 THEN 'No Rain' WHEN precpt <= 2 THEN 'Light Rain'
            WHEN precpt <= 5 THEN 'Moderate Rain' ELSE 'Heavy Rain' END AS rain_band,
    count(*) AS observations,
    CAST(round(sum(sale_amount) / count(*), 4) AS DECIMAL(38,4)) AS avg_sales,
    CAST(round(sum(sale_amount), 2) AS DECIMAL(38,2)) AS total_sales,
    CAST(round(100.0 * count(*) FILTER (WHERE sale_amount = 0) / count(*), 2) AS DOUBLE) AS zero_sales_pct
FROM fact
GROUP BY 1
