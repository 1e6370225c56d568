{behavior}
SELECT department, count(*) AS products,
    CAST(round(avg(CAST(purchase_count AS DECIMAL(20,0))), 0) AS DOUBLE) AS avg_purchases,
    CAST(round(avg(CAST(reorder_rate_pct AS DECIMAL(12,2))), 2) AS DOUBLE) AS avg_reorder_rate,
    max(purchase_count) AS max_purchases,
    CASE WHEN avg(CAST(reorder_rate_pct AS DECIMAL(12,2))) >= 55 THEN 'HIGH'
         WHEN avg(CAST(reorder_rate_pct AS DECIMAL(12,2))) >= 35 THEN 'MEDIUM' ELSE 'LOW' END AS department_signal,
    string_agg(product_name, ', ' ORDER BY popularity_rank, product_name) FILTER (WHERE popularity_rank <= 3) AS top_products
FROM behavior GROUP BY 1
