-- Pay rates for every combination of terms and salary that one person has, in whole-number
-- arithmetic: s in cents, h in thousandths of an hour, c in tenths, n in hundredths of a day.
WITH terms AS (
    SELECT full_part_time, normal_hours, ass_attribute_number1, salary_amount
    FROM assignments JOIN salaries USING (person_id)
    UNION
    SELECT full_part_time, normal_hours, ass_attribute_number1, NULL FROM assignments
), scaled AS (
    SELECT *,
           (salary_amount * 100)::HUGEINT AS s,
           (coalesce(normal_hours, 0) * 1000)::HUGEINT AS h,
           nullif((round(normal_hours, 1) * 10)::HUGEINT, 0) AS c,
           CASE WHEN full_part_time = 'PART_TIME' THEN ass_attribute_number1 END AS days,
           nullif((days * 100)::HUGEINT, 0) AS n,
           (h * 10000) // n AS daily_hours_5_places,
           (s * ((h * 10) // n)) // (52 * c) AS holiday_3_places,
           (s * 3750) // c AS full_time_3_places
    FROM terms
)
SELECT (full_part_time, normal_hours, ass_attribute_number1, salary_amount) AS terms,
       round(normal_hours, 1)::DECIMAL(6, 1) AS ContractualHours,
       days AS DaysPerWeek,
       (((daily_hours_5_places + 5 * sign(daily_hours_5_places)) // 1000)::BIGINT * 0.01)
           ::DECIMAL(10, 2) AS AverageHoursPerDay,
       (((holiday_3_places + if(holiday_3_places > 0, 5, 0)) // 10)::BIGINT * 0.01)
           ::DECIMAL(18, 2) AS HolidayCostPerDay,
       (((full_time_3_places + 5 * sign(full_time_3_places)) // 10)::BIGINT * 0.01)
           ::DECIMAL(18, 2) AS FTESalary
FROM scaled
