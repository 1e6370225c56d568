{fact},
store_city AS (
    SELECT store_id, city_id, count(*) AS n FROM retail_train
    WHERE store_id IS NOT NULL AND city_id IS NOT NULL GROUP BY 1, 2
),
best AS (
    SELECT store_id, arg_max(city_id, (n, -city_id)) AS city_id FROM store_city GROUP BY 1
),
dim_store AS (
    SELECT s.store_id, b.city_id FROM (SELECT DISTINCT store_id FROM fact) s LEFT JOIN best b USING (store_id)
)
SELECT city_id, count(*) AS stores FROM dim_store GROUP BY 1
