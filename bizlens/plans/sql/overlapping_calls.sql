-- Days on which an agent is logged on several answered calls at once: each call is compared with all others of its agent.
WITH calls AS (
    SELECT row_number() OVER () AS n, admin_user_name AS agent, date AS since, date + to_seconds(duration) AS until
    FROM (SELECT DISTINCT * FROM interactions
          WHERE interaction = 'call' AND status = 'answered' AND admin_user_name IS NOT NULL AND duration > 0)
), compared AS (
    SELECT a.n, a.agent, a.since::DATE AS day, count(*) > 1 AS shared,
           count(*) FILTER (WHERE b.since <= a.since AND b.until > a.since) AS running
    FROM calls a JOIN calls b ON b.agent = a.agent AND b.since < a.until AND b.until > a.since
    GROUP BY a.n, a.agent, a.since
)
SELECT agent, day, count(*) AS calls, count(*) FILTER (WHERE shared) AS overlapping, max(running) AS most_at_once
FROM compared GROUP BY agent, day HAVING bool_or(shared)
