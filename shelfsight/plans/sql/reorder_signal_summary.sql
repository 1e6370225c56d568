{behavior}
SELECT reorder_signal, count(*) AS products,
    CAST(round(avg(CAST(reorder_rate_pct AS DECIMAL(12,2))), 2) AS DOUBLE) AS avg_reorder_rate
FROM behavior GROUP BY 1
