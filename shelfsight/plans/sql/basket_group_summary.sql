{behavior},
departments_summary AS (
    SELECT 'department' AS level, department AS name, count(*) AS products, sum(purchase_count) AS purchases,
        sum(reorder_count) AS reorders,
        CAST(round(avg(CAST(reorder_rate_pct AS DECIMAL(12,2))), 2) AS DOUBLE) AS avg_reorder_rate
    FROM behavior GROUP BY 2
),
aisles_summary AS (
    SELECT 'aisle' AS level, aisle AS name, count(*) AS products, sum(purchase_count) AS purchases,
        sum(reorder_count) AS reorders,
        CAST(round(avg(CAST(reorder_rate_pct AS DECIMAL(12,2))), 2) AS DOUBLE) AS avg_reorder_rate
    FROM behavior GROUP BY 2 ORDER BY purchases DESC, name LIMIT 20
)
SELECT * FROM departments_summary UNION ALL SELECT * FROM aisles_summary
