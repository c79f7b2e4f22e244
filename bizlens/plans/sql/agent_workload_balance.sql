-- Leads assigned against interactions handled, per agent and week from Sunday.
WITH work AS (
    SELECT assign_to AS agent, date_entered::DATE AS day, leadid, 0 AS handled FROM leads WHERE leadid IS NOT NULL
    UNION ALL SELECT admin_user_name, date::DATE, NULL, 1 FROM interactions
), weeks AS (
    SELECT agent, day - dayofweek(day)::INT AS week, count(DISTINCT leadid) AS leads, sum(handled) AS handled
    FROM work WHERE day IS NOT NULL GROUP BY ALL
)
SELECT agent, week, leads AS leads_assigned, handled AS interactions_handled, handled / nullif(leads, 0) AS interactions_per_lead,
       100.0::DOUBLE * leads / nullif(sum(leads) OVER (PARTITION BY week), 0) AS lead_pct,
       100.0::DOUBLE * handled / nullif(sum(handled) OVER (PARTITION BY week), 0) AS interaction_pct
FROM weeks
