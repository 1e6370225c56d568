{behavior}
SELECT product_id, product_name, department, purchase_count, reorder_rate_pct, popularity_rank
FROM behavior ORDER BY purchase_count DESC, product_id LIMIT 20
