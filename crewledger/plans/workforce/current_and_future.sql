-- Job versions in force or still to come.
SELECT DISTINCT assignment_id, effective_start_date, effective_sequence, person_id,
       assignment_type, assignment_status_type,
       if(effective_start_date <= DATE '2025-08-28', 'current', 'future') AS timing,
       greatest(effective_start_date - DATE '2025-08-28', 0)::INT AS days_until,
       person_id NOT IN (
           SELECT person_id FROM assignments
           WHERE effective_latest_change = 'Y' AND effective_start_date <= DATE '2025-08-28')
           AS new_starter
FROM assignments
WHERE effective_latest_change = 'Y' AND effective_end_date >= DATE '2025-08-28'
