WITH parsed AS (
    SELECT 'eval' AS side, store_id, product_id,
        CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) END AS d
    FROM retail_eval
    UNION ALL
    SELECT 'train', store_id, product_id,
        CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) END
    FROM retail_train
)
SELECT
    (SELECT count(*) FROM retail_eval) AS eval_rows,
    (SELECT min(d) FROM parsed WHERE side = 'eval') AS eval_min_dt,
    (SELECT max(d) FROM parsed WHERE side = 'eval') AS eval_max_dt,
    (SELECT count(DISTINCT d) FROM parsed WHERE side = 'eval') AS eval_days,
    (SELECT count(*) FROM (SELECT DISTINCT store_id FROM retail_eval WHERE store_id IS NOT NULL
                           EXCEPT SELECT DISTINCT store_id FROM retail_train WHERE store_id IS NOT NULL)) AS unseen_stores,
    (SELECT count(*) FROM (SELECT DISTINCT product_id FROM retail_eval WHERE product_id IS NOT NULL
                           EXCEPT SELECT DISTINCT product_id FROM retail_train WHERE product_id IS NOT NULL)) AS unseen_products,
    (SELECT min(d) FROM parsed WHERE side = 'eval') > (SELECT max(d) FROM parsed WHERE side = 'train') AS starts_after_train
