-- Distinct (list, member) pairs of the lists naming an eligible lead.
{lead_scoring_steps}SELECT customer_ids, member, CAST(list_size AS INTEGER) AS list_size FROM members
