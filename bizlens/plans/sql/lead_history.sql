-- Per eligible lead: next lead of each list, previous status, returning flag and other ids.
{lead_scoring_steps}SELECT leadid, next_date_entered, previous_status, is_returning, previous_leadids FROM hist
