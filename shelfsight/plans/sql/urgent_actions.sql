{fact},
{recs}
SELECT store_id, product_id, dt, round(predicted_sales, 2) AS predicted_demand,
    round(recommended_reorder_qty, 0) AS reorder_qty, stockout_risk, replenishment_priority
FROM recs_final WHERE stockout_risk = 'HIGH' AND replenishment_priority = 'HIGH'
ORDER BY recommended_reorder_qty DESC, predicted_sales DESC, store_id, product_id, dt
LIMIT 10
