{fact},
{recs},
per_product AS (
    SELECT product_id, management_group_id, first_category_id, second_category_id, third_category_id,
        count(*) AS n,
        round(sum(actual_exact), 2) AS total_sales,
        CAST(round(sum(rs * (420 // rn)) * 10000) AS HUGEINT) AS p4,
        count(*) FILTER (WHERE stockout_risk = 'HIGH') AS high,
        count(*) FILTER (WHERE replenishment_priority = 'HIGH') AS urgent,
        sum(CAST(recommended_reorder_qty AS BIGINT)) AS q
    FROM recs_final GROUP BY 1, 2, 3, 4, 5
)
SELECT product_id, management_group_id, first_category_id, second_category_id, third_category_id,
    n AS observations, CAST(total_sales AS DOUBLE) AS total_sales,
    sign(p4) * ((abs(p4) * 2 + 42000) // 84000) / 100.0 AS predicted_sales,
    high AS high_risk_days, urgent AS urgent_reorders,
    ((q * 200 + n) // (2 * n)) / 100.0 AS avg_reorder_qty,
    ((high * 20000 + n) // (2 * n)) / 100.0 AS high_risk_pct
FROM per_product
