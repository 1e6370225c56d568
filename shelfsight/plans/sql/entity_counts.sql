WITH panels AS (
    SELECT 'train' AS source, * FROM retail_train
    UNION ALL
    SELECT 'eval', * FROM retail_eval
)
SELECT source, count(*) AS rows,
    count(DISTINCT city_id) AS cities, count(DISTINCT store_id) AS stores, count(DISTINCT product_id) AS products,
    count(DISTINCT CASE WHEN store_id IS NOT NULL AND product_id IS NOT NULL THEN (store_id, product_id) END) AS pairs,
    count(DISTINCT CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                        THEN CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) END) AS dates
FROM panels GROUP BY 1
