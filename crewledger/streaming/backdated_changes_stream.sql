-- Job versions that cover periods paid before they were entered.
-- uses: earnings_actions
SELECT assignment_id, effective_start_date, effective_sequence, v.person_id,
       count(DISTINCT time_period_id) AS periods_affected, min(start_date) AS first_period_start,
       (v.creation_date::DATE - effective_start_date)::INT AS days_late
FROM assignments v
JOIN earnings_actions a ON a.person_id = v.person_id AND a.creation_date < v.creation_date
WHERE effective_latest_change = 'Y' AND action_status = 'C' AND retro_component_id IS NULL
  AND greatest(effective_start_date, start_date) <= least(effective_end_date, end_date)
GROUP BY ALL
