{fact}
SELECT count(*) AS observations,
    count(DISTINCT store_id) AS stores,
    count(DISTINCT product_id) AS products,
    count(DISTINCT (store_id, product_id)) AS store_product_pairs,
    count(DISTINCT dt) AS days,
    CAST(round(sum(sale_amount), 2) AS DECIMAL(38,2)) AS total_sales,
    CAST(round(sum(sale_amount) / count(*), 4) AS DECIMAL(38,4)) AS average_daily_sales,
    sum(total_stockout_hours) AS total_stockout_hours,
    CAST(round(100.0 * count(*) FILTER (WHERE stockout_flag) / count(*), 2) AS DOUBLE) AS stockout_rate_pct,
    count(*) FILTER (WHERE sale_amount = 0) AS zero_sales_observations
FROM fact
