lines AS (
    SELECT order_id, product_id, add_to_cart_order, reordered FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, product_id ORDER BY add_to_cart_order, reordered) AS rn
        FROM order_products_prior) WHERE rn = 1
    UNION ALL
    SELECT order_id, product_id, add_to_cart_order, reordered FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, product_id ORDER BY add_to_cart_order, reordered) AS rn
        FROM order_products_train) WHERE rn = 1
),
behavior_base AS (
    SELECT l.product_id, p.product_name, a.aisle, d.department,
        count(*) AS purchase_count,
        count(*) FILTER (WHERE l.reordered = 1) AS reorder_count,
        count(DISTINCT o.user_id) AS unique_users,
        sum(l.add_to_cart_order) AS cart_sum
    FROM lines l JOIN basket_orders o USING (order_id) JOIN products p USING (product_id)
    JOIN aisles a ON a.aisle_id = p.aisle_id JOIN departments d ON d.department_id = p.department_id
    GROUP BY 1, 2, 3, 4
),
behavior AS (
    SELECT product_id, product_name, aisle, department, purchase_count, reorder_count,
        CAST(round(100.0 * reorder_count / purchase_count, 2) AS DOUBLE) AS reorder_rate_pct,
        unique_users,
        CAST(round(CAST(cart_sum AS DECIMAL(38,10)) / purchase_count, 2) AS DOUBLE) AS avg_cart_position,
        CAST(rank() OVER (ORDER BY purchase_count DESC) AS INTEGER) AS popularity_rank,
        CASE WHEN round(100.0 * reorder_count / purchase_count, 2) >= 60 THEN 'HIGH'
             WHEN round(100.0 * reorder_count / purchase_count, 2) >= 35 THEN 'MEDIUM' ELSE 'LOW' END AS reorder_signal
    FROM behavior_base
)
