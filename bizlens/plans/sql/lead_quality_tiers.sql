-- Flags, tier and score per score row.
{lead_scoring_steps}SELECT leadid, previous_leadids, sla_breach, stale_new, zero_contact, unassigned, returning_lost,
       no_outbound_calls, overdue_lifetime, lead_quality, lead_total_score FROM scored
