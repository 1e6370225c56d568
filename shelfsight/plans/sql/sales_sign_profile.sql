{fact}
SELECT count(*) FILTER (WHERE sale_amount < 0) AS negative,
    count(*) FILTER (WHERE sale_amount = 0) AS zero,
    count(*) FILTER (WHERE sale_amount > 0) AS positive,
    CAST(round(100.0 * count(*) FILTER (WHERE sale_amount = 0) / count(*), 2) AS DOUBLE) AS zero_pct,
    min(sale_amount) AS min_sales, max(sale_amount) AS max_sales
FROM fact
