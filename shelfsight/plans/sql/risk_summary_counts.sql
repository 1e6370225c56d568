{fact},
{recs},
latest AS (SELECT * FROM recs_final WHERE dt = (SELECT max(dt) FROM recs_final))
SELECT 'HIGH' AS risk, count(*) FILTER (WHERE stockout_risk = 'HIGH') AS rows FROM latest
UNION ALL SELECT 'MEDIUM', count(*) FILTER (WHERE stockout_risk = 'MEDIUM') FROM latest
UNION ALL SELECT 'LOW', count(*) FILTER (WHERE stockout_risk = 'LOW') FROM latest
UNION ALL SELECT 'TOTAL', count(*) FROM latest
