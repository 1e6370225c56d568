SELECT 'hours_sale' AS array_name, CAST(len(hours_sale) AS INTEGER) AS length, count(*) AS rows,
    coalesce(len(hours_sale) = 24, false) AS is_valid
FROM retail_train GROUP BY 1, 2, 4
UNION ALL
SELECT 'hours_stock_status', CAST(len(hours_stock_status) AS INTEGER), count(*),
    coalesce(len(hours_stock_status) = 24, false)
FROM retail_train GROUP BY 1, 2, 4
