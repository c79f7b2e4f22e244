-- Descriptions with &lt;/&gt; decoded, tags removed, cut to 3,800 characters.
SELECT DISTINCT CAST(id AS BIGINT) AS task_id, updated_at,
       substr(regexp_replace(replace(replace(description, '&lt;', '<'), '&gt;', '>'), '<[^>]*>', '', 'g'), 1, 3800) AS description,
       CAST(length(description) AS INTEGER) AS raw_length
FROM tasks
