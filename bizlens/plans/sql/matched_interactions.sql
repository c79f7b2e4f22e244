-- Tagged interactions whose id list mentions a product_a lead entered in February 2026.
SELECT customer_ids, interaction AS interaction_type, date, duration,
       coalesce(direction, 'NONE') AS direction,
       CASE WHEN interaction = 'email' THEN 'Sent' ELSE status END AS status,
       phone_number, admin_user_name AS user_name, department, from_email, to_email
FROM interactions i
WHERE products = 'lead - product_a'
  AND EXISTS (
      SELECT 1 FROM leads l
      WHERE l.product = 'product_a'
        AND l.date_entered >= TIMESTAMP '2026-02-01 00:00:00'
        AND l.date_entered < TIMESTAMP '2026-03-01 00:00:00'
        AND contains(i.customer_ids, l.leadid))
