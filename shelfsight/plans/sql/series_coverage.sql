{fact},
per_series AS (SELECT store_id, product_id, count(DISTINCT dt) AS days FROM fact GROUP BY 1, 2)
SELECT count(*) AS series, min(days) AS min_days, max(days) AS max_days, avg(days) AS mean_days,
    count(*) FILTER (WHERE days < 90) AS short_series, count(*) FILTER (WHERE days > 90) AS long_series
FROM per_series
