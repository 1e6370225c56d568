{behavior}
SELECT product_id, product_name, department, purchase_count, reorder_rate_pct
FROM behavior WHERE purchase_count >= 1000
ORDER BY reorder_rate_pct DESC, purchase_count DESC, product_id LIMIT 20
