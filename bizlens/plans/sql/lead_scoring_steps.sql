-- The steps of lead scoring for February 2026 as CTEs (no final SELECT): substring
-- matches with contains(), business hours as a sum over a day series.
WITH cand AS (
    SELECT DISTINCT leadid, first_name, last_name, date_entered, lead_source, country, assign_to, status,
           leadlifetime, accountid
    FROM leads
    WHERE product = 'product_a' AND date_entered >= TIMESTAMP '2026-02-01 00:00:00'
), cml AS (
    SELECT leadid, first_name || ' ' || last_name AS full_name, date_entered, lead_source,
           CASE WHEN country IN ('0', '') THEN 'None' ELSE country END AS country,
           assign_to, status, leadlifetime,
           CASE WHEN EXISTS (SELECT 1 FROM customers c WHERE c.accountid = cand.accountid) THEN 'Y' ELSE 'N' END AS sold
    FROM cand
    WHERE leadid <> 'xxxxxxxx-xxxx-xxxx-xxxx-xxxxxxxxxxxx'
      AND first_name IS NOT NULL AND last_name IS NOT NULL
      AND NOT contains(lower(first_name || ' ' || last_name), 'test')
), mi AS (
    SELECT customer_ids, interaction AS interaction_type, date,
           CASE WHEN interaction = 'email' THEN 'Sent' ELSE status END AS status
    FROM interactions i
    WHERE products = 'lead - product_a'
      AND EXISTS (
          SELECT 1 FROM leads l
          WHERE l.product = 'product_a'
            AND l.date_entered >= TIMESTAMP '2026-02-01 00:00:00'
            AND l.date_entered < TIMESTAMP '2026-03-01 00:00:00'
            AND contains(i.customer_ids, l.leadid))
), cand_hits AS (
    SELECT c.leadid, m.date, m.interaction_type, m.status
    FROM cml c JOIN mi m ON contains(m.customer_ids, c.leadid) AND m.date >= c.date_entered
), first_hit AS (
    SELECT leadid, min(date) AS first_at FROM cand_hits GROUP BY leadid
), first_type AS (
    SELECT h.leadid, min(h.interaction_type) AS first_type
    FROM cand_hits h JOIN first_hit f ON h.leadid = f.leadid AND h.date = f.first_at
    GROUP BY h.leadid
), resp AS (
    SELECT c.*, f.first_at AS first_interaction_at,
           CASE t.first_type WHEN 'call' THEN 'Phone' WHEN 'omni_channel' THEN 'WhatsApp'
                             WHEN 'email' THEN 'Email' ELSE 'Unknown' END AS entry_channel
    FROM cml c LEFT JOIN first_hit f ON c.leadid = f.leadid LEFT JOIN first_type t ON c.leadid = t.leadid
), hours AS (
    SELECT r.leadid,
           CASE
             WHEN r.first_interaction_at IS NULL THEN NULL
             WHEN r.date_entered >= r.first_interaction_at THEN 0
             WHEN CAST(r.date_entered AS DATE) = CAST(r.first_interaction_at AS DATE)
                  AND dayofweek(r.date_entered) NOT IN (5, 6)
                  AND r.first_interaction_at < date_trunc('day', r.first_interaction_at) + INTERVAL 9 HOUR
               THEN round(CAST(epoch_us(r.first_interaction_at) - epoch_us(date_trunc('day', r.first_interaction_at) + INTERVAL 9 HOUR) AS DECIMAL(38, 6)) / 3600000000, 0)
             ELSE round(CAST((
                 SELECT coalesce(sum(greatest(0,
                        epoch_us(least(r.first_interaction_at, d.day + INTERVAL 18 HOUR))
                        - epoch_us(greatest(r.date_entered, d.day + INTERVAL 9 HOUR)))), 0)
                 FROM (SELECT unnest(generate_series(date_trunc('day', r.date_entered),
                                                     date_trunc('day', r.first_interaction_at),
                                                     INTERVAL 1 DAY)) AS day) d
                 WHERE dayofweek(d.day) NOT IN (5, 6)) AS DECIMAL(38, 6)) / 3600000000, 0)
           END::DOUBLE AS first_response_hours
    FROM resp r
), lists AS (
    SELECT DISTINCT m.customer_ids FROM mi m WHERE EXISTS (SELECT 1 FROM cml c WHERE contains(m.customer_ids, c.leadid))
), members AS (
    SELECT DISTINCT customer_ids, piece AS member, len(string_split(customer_ids, ',')) AS list_size
    FROM (SELECT customer_ids, unnest(string_split(customer_ids, ',')) AS piece FROM lists)
), ordered AS (
    SELECT m.customer_ids, m.member, m.list_size, c.leadid IS NOT NULL AS is_lead,
           lead(c.date_entered) OVER w AS next_date_entered,
           lag(c.status) OVER w AS previous_status
    FROM members m LEFT JOIN cml c ON c.leadid = m.member
    WINDOW w AS (PARTITION BY m.customer_ids ORDER BY c.date_entered ASC NULLS LAST, m.member ASC)
), hist AS (
    SELECT DISTINCT member AS leadid, next_date_entered, previous_status,
           CASE WHEN member <> '' AND list_size > 1 THEN 'Y' ELSE 'N' END AS is_returning,
           array_to_string(list_filter(string_split(customer_ids, ','), lambda x: x <> member), ',') AS previous_leadids
    FROM ordered WHERE is_lead
    UNION ALL
    SELECT leadid, NULL, NULL, 'N', 'None' FROM cml WHERE leadid NOT IN (SELECT member FROM ordered WHERE is_lead)
), counted AS (
    SELECT h.*,
           (SELECT count(*) FROM cand_hits x WHERE x.leadid = h.leadid AND (h.next_date_entered IS NULL OR x.date < h.next_date_entered)) AS total_interactions,
           (SELECT count(*) FROM cand_hits x WHERE x.leadid = h.leadid AND (h.next_date_entered IS NULL OR x.date < h.next_date_entered) AND x.status = 'answered') AS answered_calls,
           (SELECT count(*) FROM cand_hits x WHERE x.leadid = h.leadid AND (h.next_date_entered IS NULL OR x.date < h.next_date_entered) AND x.status = 'not_answered') AS unanswered_calls,
           (SELECT count(*) FROM cand_hits x WHERE x.leadid = h.leadid AND (h.next_date_entered IS NULL OR x.date < h.next_date_entered) AND x.interaction_type = 'omni_channel') AS whatsapp_messages,
           (SELECT count(*) FROM cand_hits x WHERE x.leadid = h.leadid AND (h.next_date_entered IS NULL OR x.date < h.next_date_entered) AND x.interaction_type = 'email') AS emails
    FROM hist h
), flagged AS (
    SELECT r.leadid, r.full_name, r.date_entered, r.lead_source, r.country, r.assign_to, r.status, r.sold,
           r.leadlifetime, r.first_interaction_at, hr.first_response_hours, r.entry_channel, k.is_returning,
           k.previous_leadids, k.previous_status, k.total_interactions, k.answered_calls, k.unanswered_calls,
           k.whatsapp_messages, k.emails,
           CASE WHEN hr.first_response_hours > 4 THEN 'Y' ELSE 'N' END AS sla_breach,
           CASE WHEN r.status = 'New' AND r.leadlifetime > 1 THEN 'Y' ELSE 'N' END AS stale_new,
           CASE WHEN k.total_interactions = 0 AND r.status <> 'Converted' AND r.lead_source <> 'Internet Site' THEN 'Y' ELSE 'N' END AS zero_contact,
           CASE WHEN r.assign_to = 'unassigned' THEN 'Y' ELSE 'N' END AS unassigned,
           CASE WHEN k.is_returning = 'Y' AND k.previous_status <> 'Converted' AND hr.first_response_hours > 4 THEN 'Y' ELSE 'N' END AS returning_lost,
           CASE WHEN k.answered_calls = 0 AND k.unanswered_calls = 0 THEN 'Y' ELSE 'N' END AS no_outbound_calls,
           CASE WHEN r.leadlifetime >= 5 THEN 'Y' ELSE 'N' END AS overdue_lifetime
    FROM counted k JOIN resp r ON r.leadid = k.leadid JOIN hours hr ON hr.leadid = k.leadid
), tiered AS (
    SELECT *,
           CASE WHEN sla_breach = 'Y' OR unassigned = 'Y' OR returning_lost = 'Y' OR overdue_lifetime = 'Y' THEN 'Critical'
                WHEN stale_new = 'Y' OR zero_contact = 'Y' OR no_outbound_calls = 'Y' THEN 'Problematic'
                WHEN answered_calls >= 1 AND first_response_hours <= 2 AND leadlifetime < 5 THEN 'Excellent'
                ELSE 'Good' END AS lead_quality
    FROM flagged
), scored AS (
    SELECT *,
           CAST(CASE lead_quality WHEN 'Critical' THEN 1 WHEN 'Problematic' THEN 2 WHEN 'Good' THEN 3 ELSE 5 END
                + CASE WHEN sold = 'Y' AND status = 'Converted' THEN 5 ELSE 0 END AS INTEGER) AS lead_total_score
    FROM tiered
)
