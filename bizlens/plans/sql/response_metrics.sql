-- Median first response, lifetime mean and median, mean interactions and answered calls.
SELECT median(first_response_hours)::DOUBLE AS median_first_response_hours, avg(leadlifetime) AS mean_lifetime,
       median(leadlifetime)::DOUBLE AS median_lifetime, avg(total_interactions) AS mean_interactions,
       avg(answered_calls) AS mean_answered_calls
FROM ({lead_scores}) s
