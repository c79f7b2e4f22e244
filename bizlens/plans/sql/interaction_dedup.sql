-- Distinct interaction rows with copy counts, leaving out rows that name no lead.
SELECT customer_ids, interaction, date, duration, direction, status, phone_number, admin_user_name, department,
       from_email, to_email, products, count(*) AS copies
FROM interactions
WHERE customer_ids IS NOT NULL AND NOT regexp_matches(customer_ids, '^[\s,]*$')
GROUP BY ALL
