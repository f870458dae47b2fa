-- Each person's cost for a period, split over departments by looking at every single day.
-- uses: paid_amounts, main_versions
WITH costs AS (
    SELECT person_id, time_period_id, start_date, end_date,
           (round(sum(amount), 2) * 100)::HUGEINT AS cents
    FROM paid_amounts
    WHERE classification IN ('Earnings', 'Employer Charges')
    GROUP BY ALL
), daily AS (
    SELECT c.*, organization_id
    FROM (SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS day
          FROM costs) c
    LEFT JOIN main_versions v
           ON v.person_id = c.person_id AND day BETWEEN effective_start_date AND effective_end_date
    QUALIFY row_number() OVER (
        PARTITION BY c.person_id, time_period_id, day ORDER BY priority DESC) = 1
), shares AS (
    SELECT person_id, time_period_id, organization_id, cents, count(*)::INT AS days,
           cents * count(*) // any_value(end_date - start_date + 1) AS part
    FROM daily
    GROUP BY person_id, time_period_id, organization_id, cents
)
SELECT person_id, time_period_id, organization_id, days,
       ((part + if(row_number() OVER (payslip ORDER BY days DESC, organization_id NULLS LAST) = 1,
                   cents - sum(part) OVER payslip, 0))::DECIMAL(26, 0) * 0.01)::DECIMAL(26, 2)
           AS allocated
FROM shares
WINDOW payslip AS (PARTITION BY person_id, time_period_id)
