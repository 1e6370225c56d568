{fact},
bands AS (
    SELECT CASE WHEN total_stockout_hours = 0 THEN 'No Stockout' WHEN total_stockout_hours <= 6 THEN 'Low (1-6h)'
                WHEN total_stockout_hours <= 12 THEN 'Medium (7-12h)' WHEN total_stockout_hours <= 18 THEN 'High (13-18h)'
                ELSE 'Severe (19-24h)' END AS severity,
        count(*) AS observations,
        CAST(round(sum(sale_amount) / count(*), 4) AS DECIMAL(38,4)) AS avg_sales
    FROM fact GROUP BY 1
)
SELECT severity, observations,
    CAST(round(100.0 * observations / sum(observations) OVER (), 2) AS DOUBLE) AS share_pct, avg_sales
FROM bands
