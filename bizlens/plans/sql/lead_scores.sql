-- Full lead-score rows of February 2026.
{lead_scoring_steps}SELECT * FROM scored
