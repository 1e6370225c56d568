WITH checked AS (
    SELECT stock_hour6_22_cnt IS NOT NULL AND coalesce(len(hours_stock_status), -1) = 24 AS is_checked,
        stock_hour6_22_cnt = len(list_filter(hours_stock_status[7:22], lambda x: x = 1)) AS is_match
    FROM retail_train
)
SELECT count(*) FILTER (WHERE is_checked) AS checked,
    count(*) FILTER (WHERE is_checked AND is_match) AS matches,
    count(*) FILTER (WHERE is_checked AND NOT is_match) AS mismatches,
    count(*) FILTER (WHERE NOT is_checked) AS skipped
FROM checked
