{fact}
SELECT count(*) FILTER (WHERE stockout_flag) AS with_stockout,
    count(*) FILTER (WHERE NOT stockout_flag) AS without_stockout,
    min(total_stockout_hours) AS min_hours, max(total_stockout_hours) AS max_hours,
    avg(total_stockout_hours) AS mean_hours,
    avg(total_stockout_hours) FILTER (WHERE stockout_flag) AS mean_hours_when_out
FROM fact
