-- The benefit cost report on the run date, also deduplicated, and on each month's last day.
-- uses: result_amounts, earnings_actions, main_versions
WITH runs AS (
    SELECT DATE '2025-08-28' AS run_date, unnest([false, true]) AS deduped
    UNION ALL
    SELECT last_day(month), false
    FROM generate_series(DATE '2024-08-01', DATE '2025-08-01', INTERVAL 1 MONTH) t(month)
), memberships AS (
    SELECT DISTINCT input_value_id, unnest(element_groups) AS item FROM pay_inputs
), benefits AS (
    SELECT item, l.*, l.language = 'US' AND l.source_lang = 'US' AS english
    FROM (SELECT DISTINCT item FROM memberships)
    JOIN lookup_values l
      ON l.lookup_type = 'BENEFIT_ITEM' AND l.lookup_code = replace(item.group_name, 'Benefit_', '')
), versions AS (
    SELECT *, row_number() OVER (PARTITION BY priority) AS copy_number FROM main_versions
), numbers AS (
    SELECT run_date, deduped, person_id, person_number
    FROM runs
    JOIN people ON NOT deduped OR run_date BETWEEN effective_start_date AND effective_end_date
    QUALIFY NOT deduped OR row_number() OVER (
        PARTITION BY run_date, deduped, person_id ORDER BY effective_start_date DESC) = 1
), owned AS (
    SELECT r.input_value_id, r.element_type_id, r.amount, m.item, a.process_sub_date AS paid_on,
           a.start_date AS period_start, v.person_id, v.period_of_service_id, v.priority,
           v.copy_number, paid_on BETWEEN v.effective_start_date AND v.effective_end_date AS held
    FROM result_amounts r
    JOIN memberships m USING (input_value_id)
    JOIN earnings_actions a USING (payroll_rel_action_id)
    JOIN versions v
      ON v.payroll_relationship_id = a.payroll_relationship_id
     AND v.payroll_assignment_id = coalesce(r.payroll_assignment_id, v.payroll_assignment_id)
     AND v.payroll_term_id = coalesce(r.payroll_term_id, v.payroll_term_id)
), reportable AS (
    SELECT o.*,
           (SELECT count(*) FROM element_entries e
            WHERE e.person_id = o.person_id AND e.element_type_id = o.element_type_id
              AND paid_on BETWEEN e.effective_start_date AND e.effective_end_date) AS entries
    FROM owned o
    JOIN pay_inputs i USING (input_value_id)
    JOIN service_periods s USING (period_of_service_id, person_id)
    WHERE held AND amount IS NOT NULL AND i.input_name = 'Pay Value'
      AND paid_on BETWEEN i.effective_start_date AND i.effective_end_date
      AND last_day(coalesce(s.actual_termination_date, period_start)) = last_day(period_start)
), costs AS (
    SELECT run_date, deduped, person_id, item, amount * if(deduped, 1, entries) AS cost,
           NOT deduped AS any_language
    FROM reportable JOIN runs ON last_day(run_date) = last_day(paid_on)
    WHERE entries > 0 AND (NOT deduped OR copy_number = 1)
    UNION ALL
    SELECT run_date, deduped, person_id, item, 0, false
    FROM (SELECT run_date, deduped, person_id, priority,
                 unnest((SELECT list(DISTINCT item) FROM benefits)) AS item
          FROM runs JOIN versions ON run_date BETWEEN effective_start_date AND effective_end_date) z
    ANTI JOIN owned o
      ON o.priority = z.priority AND o.item IS NOT DISTINCT FROM z.item
     AND last_day(o.paid_on) = last_day(z.run_date)
)
SELECT run_date, deduped, person_number AS EmployeeNumber, b.description AS CategoryKey,
       b.lookup_code AS ItemExternalID, b.meaning AS ItemName, b.item.description AS Type,
       if(round(sum(cost), 2) = 0, '0',
          if(sum(cost) < 0, '-', '') || rtrim(trim(abs(round(sum(cost), 2))::VARCHAR, '0'), '.'))
           AS EmployeeCost
FROM costs c
JOIN numbers USING (run_date, deduped, person_id)
JOIN benefits b ON b.item IS NOT DISTINCT FROM c.item
WHERE any_language OR english
GROUP BY ALL
