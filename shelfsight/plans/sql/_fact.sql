panel AS (
    SELECT *,
        CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) END AS dt_date
    FROM retail_train
),
candidates AS (
    SELECT DISTINCT * FROM panel
    WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND dt_date IS NOT NULL
      AND sale_amount IS NOT NULL AND stock_hour6_22_cnt IS NOT NULL AND discount IS NOT NULL
      AND holiday_flag IS NOT NULL AND activity_flag IS NOT NULL AND precpt IS NOT NULL
      AND avg_temperature IS NOT NULL AND avg_humidity IS NOT NULL AND avg_wind_level IS NOT NULL
),
ranked AS (
    SELECT *, max(sale_amount) OVER (PARTITION BY store_id, product_id, dt_date) AS top_amount
    FROM candidates
),
winners AS (
    SELECT *, count(*) OVER (PARTITION BY store_id, product_id, dt_date) AS tops
    FROM ranked WHERE sale_amount = top_amount
),
fact AS (
    SELECT store_id, product_id, dt_date AS dt,
        CAST(sale_amount AS DECIMAL(12,4)) AS sale_amount,
        stock_hour6_22_cnt,
        CAST(coalesce(len(list_filter(hours_stock_status, lambda x: x = 1)), 0) AS INTEGER) AS total_stockout_hours,
        coalesce(len(list_filter(hours_stock_status, lambda x: x = 1)), 0) > 0 AS stockout_flag,
        CAST(discount AS DECIMAL(8,4)) AS discount,
        holiday_flag, activity_flag,
        CAST(precpt AS DECIMAL(10,4)) AS precpt,
        CAST(avg_temperature AS DECIMAL(10,4)) AS avg_temperature,
        CAST(avg_humidity AS DECIMAL(10,4)) AS avg_humidity,
        CAST(avg_wind_level AS DECIMAL(10,4)) AS avg_wind_level
    FROM winners WHERE tops = 1
)
