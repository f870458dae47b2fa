-- Net pay for periods after a person's service.
-- uses: paid_amounts
WITH payslips AS (
    SELECT person_id, time_period_id, start_date, end_date, sum(amount)::DECIMAL(28, 4) AS net_paid
    FROM paid_amounts
    WHERE input_name = 'Net Pay'
    GROUP BY ALL
), in_service AS (
    SELECT person_id, time_period_id
    FROM (SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS day
          FROM payslips)
    JOIN service_periods USING (person_id)
    WHERE day BETWEEN date_start AND coalesce(actual_termination_date, day)
)
SELECT person_id, time_period_id, max(actual_termination_date) AS leave_date,
       (start_date - leave_date)::INT AS days_after, net_paid
FROM payslips
JOIN service_periods USING (person_id)
ANTI JOIN in_service USING (person_id, time_period_id)
WHERE net_paid > 0 AND actual_termination_date < start_date
GROUP BY person_id, time_period_id, start_date, net_paid
