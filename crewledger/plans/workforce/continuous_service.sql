-- Unbroken spells of service. A spell starts where no period covers the day before.
WITH covered AS (
    SELECT person_id, date_start, coalesce(actual_termination_date, DATE '4712-12-31') AS date_end
    FROM service_periods
    WHERE date_end >= date_start
), starts AS (
    SELECT DISTINCT a.person_id, a.date_start AS spell_start
    FROM covered a
    ANTI JOIN covered b
      ON b.person_id = a.person_id AND a.date_start - 1 BETWEEN b.date_start AND b.date_end
), spells AS (
    SELECT c.person_id, spell_start, max(date_end) AS spell_end, count(*) AS periods
    FROM covered c ASOF JOIN starts s ON s.person_id = c.person_id AND date_start >= spell_start
    GROUP BY ALL
)
SELECT person_id, (row_number() OVER career)::INT AS spell_number, spell_start, spell_end, periods,
       greatest(least(spell_end, DATE '2025-08-28') - spell_start + 1, 0)::INT AS service_days,
       (spell_start - lag(spell_end) OVER career - 1)::INT AS break_days
FROM spells
WINDOW career AS (PARTITION BY person_id ORDER BY spell_start)
