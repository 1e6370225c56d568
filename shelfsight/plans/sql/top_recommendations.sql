{fact},
{recs}
SELECT store_id, product_id, dt, predicted_sales, recommended_reorder_qty, stockout_risk, replenishment_priority
FROM recs_final WHERE replenishment_priority = 'HIGH'
ORDER BY predicted_sales DESC, recommended_reorder_qty DESC, store_id, product_id, dt
LIMIT 20
