-- Rows carrying each of the seven problem flags and their share.
WITH s AS (SELECT * FROM ({lead_scores}) x), f AS (
    SELECT 'sla_breach' AS flag, count(*) FILTER (WHERE sla_breach = 'Y') AS leads, count(*) AS n FROM s
    UNION ALL SELECT 'stale_new', count(*) FILTER (WHERE stale_new = 'Y'), count(*) FROM s
    UNION ALL SELECT 'zero_contact', count(*) FILTER (WHERE zero_contact = 'Y'), count(*) FROM s
    UNION ALL SELECT 'unassigned', count(*) FILTER (WHERE unassigned = 'Y'), count(*) FROM s
    UNION ALL SELECT 'returning_lost', count(*) FILTER (WHERE returning_lost = 'Y'), count(*) FROM s
    UNION ALL SELECT 'no_outbound_calls', count(*) FILTER (WHERE no_outbound_calls = 'Y'), count(*) FROM s
    UNION ALL SELECT 'overdue_lifetime', count(*) FILTER (WHERE overdue_lifetime = 'Y'), count(*) FROM s
)
SELECT flag, leads, CASE WHEN n > 0 THEN round(CAST(leads AS DECIMAL(38, 10)) * 100 / n, 1)::DOUBLE END AS pct FROM f
