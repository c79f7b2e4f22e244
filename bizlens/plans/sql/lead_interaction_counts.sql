-- Interaction counts per history row.
{lead_scoring_steps}SELECT * FROM counted
