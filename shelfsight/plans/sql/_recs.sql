path_counts AS (
    SELECT product_id, management_group_id AS m, first_category_id AS f, second_category_id AS s,
        third_category_id AS t, count(*) AS n
    FROM retail_train
    WHERE product_id IS NOT NULL AND management_group_id IS NOT NULL AND first_category_id IS NOT NULL
      AND second_category_id IS NOT NULL AND third_category_id IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5
),
paths AS (
    SELECT product_id, arg_max({'m': m, 'f': f, 's': s, 't': t}, (n, -m, -f, -s, -t)) AS p
    FROM path_counts GROUP BY 1
),
frames AS (
    SELECT store_id, product_id, dt,
        sum(sale_amount) OVER w7 AS rs,
        count(*) OVER w7 AS rn,
        sum(CASE WHEN stockout_flag THEN 1 ELSE 0 END) OVER w7 AS sd,
        lead(sale_amount) OVER (PARTITION BY store_id, product_id ORDER BY dt) AS target
    FROM fact
    WINDOW w7 AS (PARTITION BY store_id, product_id ORDER BY dt ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
),
test_rows AS (
    SELECT *, CAST(rs AS DOUBLE) / rn AS pred, CAST(round(7 * rs * 10000) AS BIGINT) AS qn, rn * 10000 AS qd
    FROM frames
    WHERE target IS NOT NULL AND dt BETWEEN DATE '2024-06-19' AND DATE '2024-06-24'
),
recs AS (
    SELECT r.store_id, r.product_id, r.dt,
        CAST(r.target AS DOUBLE) AS actual_sales, r.target AS actual_exact, r.pred AS predicted_sales,
        r.rs, r.rn,
        CASE WHEN r.sd >= 5 AND r.pred >= 1.5 THEN 'HIGH' WHEN r.sd >= 3 OR r.pred >= 1.0 THEN 'MEDIUM' ELSE 'LOW' END
            AS stockout_risk,
        p.p.m AS management_group_id, p.p.f AS first_category_id, p.p.s AS second_category_id,
        p.p.t AS third_category_id,
        CAST(CASE WHEN r.qn <= 0 THEN 1
             ELSE greatest(1, r.qn // r.qd + CASE WHEN 2 * (r.qn % r.qd) > r.qd THEN 1
                                                   WHEN 2 * (r.qn % r.qd) = r.qd THEN (r.qn // r.qd) % 2
                                                   ELSE 0 END) END AS DOUBLE) AS recommended_reorder_qty
    FROM test_rows r LEFT JOIN paths p USING (product_id)
),
recs_final AS (
    SELECT *,
        CASE WHEN stockout_risk = 'HIGH' AND predicted_sales >= 1.5 THEN 'HIGH'
             WHEN stockout_risk = 'MEDIUM' AND predicted_sales >= 1.0 THEN 'MEDIUM' ELSE 'LOW' END
            AS replenishment_priority
    FROM recs
)
