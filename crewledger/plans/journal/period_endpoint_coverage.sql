-- Completed actions without exactly one posted job version on their period's first or last day.
-- uses: earnings_actions, main_versions
WITH matches AS (
    SELECT payroll_rel_action_id, person_id, period_name,
           start_date BETWEEN effective_start_date AND effective_end_date
               OR end_date BETWEEN effective_start_date AND effective_end_date AS at_endpoint,
           [day FOR day IN generate_series(start_date, end_date, INTERVAL 1 DAY)
            IF day BETWEEN effective_start_date AND effective_end_date] AS days
    FROM earnings_actions
    LEFT JOIN (FROM main_versions WHERE active_employee AND legislation_code = 'GB')
         USING (person_id)
    WHERE action_status = 'C'
)
SELECT payroll_rel_action_id, person_id, period_name,
       count(*) FILTER (at_endpoint) AS endpoint_versions,
       count(*) FILTER (len(days) > 0) AS overlap_versions,
       len(list_distinct(flatten(list(days)))) AS covered_days
FROM matches
GROUP BY ALL
HAVING endpoint_versions <> 1
