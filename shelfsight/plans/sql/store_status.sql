{fact},
{recs},
per_store AS (
    SELECT store_id, count(*) AS n, count(*) FILTER (WHERE stockout_risk = 'HIGH') AS high
    FROM recs_final GROUP BY 1
),
pct AS (SELECT store_id, ((high * 20000 + n) // (2 * n)) / 100.0 AS high_risk_pct FROM per_store)
SELECT store_id, high_risk_pct,
    CASE WHEN high_risk_pct < 10 THEN 'Good' WHEN high_risk_pct < 15 THEN 'Attention' ELSE 'Action Required' END AS status
FROM pct
