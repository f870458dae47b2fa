-- Holders, starters and stoppers of each benefit at every month end.
WITH members AS (
    SELECT element_type_id, replace(unnest(element_groups).group_name, 'Benefit_', '')
               AS lookup_code
    FROM pay_inputs
), grid AS (
    SELECT DISTINCT lookup_code,
           unnest(generate_series(DATE '2024-08-01', DATE '2025-08-01', INTERVAL 1 MONTH))::DATE
               AS first_day
    FROM lookup_values
    WHERE lookup_type = 'BENEFIT_ITEM'
), per_person AS (
    SELECT lookup_code, last_day(first_day) AS month_end, person_id,
           bool_or(last_day(first_day) BETWEEN effective_start_date AND effective_end_date)
               AS holds,
           bool_or(first_day - 1 BETWEEN effective_start_date AND effective_end_date) AS held
    FROM grid LEFT JOIN members USING (lookup_code)
    LEFT JOIN element_entries USING (element_type_id)
    GROUP BY ALL
)
SELECT lookup_code, month_end,
       count(*) FILTER (holds) AS holders,
       count(*) FILTER (holds AND NOT held) AS starters,
       count(*) FILTER (held AND NOT holds) AS stoppers
FROM per_person
GROUP BY ALL
