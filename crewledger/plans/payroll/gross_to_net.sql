-- The payroll register per person and period.
-- uses: paid_amounts
SELECT person_id, time_period_id, count(DISTINCT payroll_rel_action_id) AS actions,
       sum(if(classification = 'Earnings', amount, 0))::DECIMAL(28, 4) AS gross,
       sum(if(classification = 'Deductions', amount, 0))::DECIMAL(28, 4) AS deductions,
       sum(if(classification = 'Employer Charges', amount, 0))::DECIMAL(28, 4) AS employer_charges,
       sum(if(classification = 'Payments', amount, 0))::DECIMAL(28, 4) AS net_paid,
       (gross - deductions - net_paid)::DECIMAL(28, 4) AS difference,
       abs(difference) * 100 <= actions AS balanced
FROM paid_amounts
GROUP BY person_id, time_period_id
