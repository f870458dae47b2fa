-- Benefit deductions and entries that do not match one to one.
-- uses: paid_amounts, earnings_actions
WITH elements AS (
    SELECT list(DISTINCT element_type_id) AS ids
    FROM (SELECT *, unnest(element_groups) AS item FROM pay_inputs)
    WHERE input_name = 'Pay Value' AND starts_with(item.group_name, 'Benefit_')
), grid AS (
    SELECT DISTINCT person_id, time_period_id, process_sub_date,
           unnest((SELECT ids FROM elements)) AS element_type_id
    FROM earnings_actions
    WHERE action_status = 'C' AND retro_component_id IS NULL
), cases AS (
    SELECT person_id, time_period_id, element_type_id,
           (SELECT count(*) FROM element_entries e
            WHERE e.person_id = g.person_id AND e.element_type_id = g.element_type_id
              AND g.process_sub_date BETWEEN e.effective_start_date AND e.effective_end_date)
               AS entries,
           (SELECT sum(amount)::DECIMAL(28, 4) FROM paid_amounts p
            WHERE p.person_id = g.person_id AND p.time_period_id = g.time_period_id
              AND p.element_type_id = g.element_type_id) AS paid
    FROM grid g
)
SELECT *,
       CASE WHEN paid IS NOT NULL AND entries = 0 THEN 'not_enrolled'
            WHEN paid IS NULL AND entries > 0 THEN 'not_deducted'
            WHEN paid IS NOT NULL AND entries > 1 THEN 'several_entries' END AS finding
FROM cases
WHERE finding IS NOT NULL
