-- Interactions, answered interactions and latest date per mentioned lead id and channel.
WITH r AS (
    SELECT row_number() OVER () AS rid, customer_ids, interaction, status, date FROM interactions
), m AS (
    SELECT DISTINCT rid, interaction, status, date,
           unnest(list_filter(list_transform(string_split(customer_ids, ','), lambda x: trim(x)), lambda x: x <> '')) AS leadid
    FROM r WHERE customer_ids IS NOT NULL
)
SELECT leadid, interaction, count(*) AS interactions, count(*) FILTER (WHERE status = 'answered') AS answered,
       max(date) AS last_date
FROM m GROUP BY ALL
