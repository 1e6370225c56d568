{fact}
SELECT CASE WHEN avg_temperature < 18 THEN 'Cool' WHEN avg_temperature < 23 THEN 'Moderate'
            WHEN avg_temperature < 27 THEN 'Warm' ELSE 'Hot' END AS temperature_band,
    count(*) AS observations,
    CAST(round(sum(sale_amount) / count(*), 4) AS DECIMAL(38,4)) AS avg_sales,
    CAST(round(sum(sale_amount), 2) AS DECIMAL(38,2)) AS total_sales
FROM fact
GROUP BY 1
