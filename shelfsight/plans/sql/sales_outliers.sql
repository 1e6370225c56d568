{fact},
cuts AS (
    SELECT quantile_cont(CAST(sale_amount AS DOUBLE), 0.95) AS p95u,
        quantile_cont(CAST(sale_amount AS DOUBLE), 0.99) AS p99u,
        quantile_cont(CAST(sale_amount AS DOUBLE), 0.999) AS p999u,
        max(CAST(sale_amount AS DOUBLE)) AS max_sales
    FROM fact
)
SELECT round(p95u, 4) AS p95, round(p99u, 4) AS p99, round(p999u, 4) AS p999, max_sales,
    (SELECT count(*) FROM fact WHERE CAST(sale_amount AS DOUBLE) > p99u) AS above_p99,
    (SELECT count(*) FROM fact WHERE CAST(sale_amount AS DOUBLE) > p999u) AS above_p999
FROM cuts
