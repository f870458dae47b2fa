-- Sets of benefit elements that are often held together, from all subsets of all baskets.
WITH RECURSIVE held AS (
    SELECT DISTINCT person_id, element_type_id AS element
    FROM element_entries
    WHERE DATE '2025-08-28' BETWEEN effective_start_date AND effective_end_date
      AND element_type_id IN (
          SELECT element_type_id FROM (SELECT *, unnest(element_groups) AS item FROM pay_inputs)
          WHERE starts_with(item.group_name, 'Benefit_'))
), shares AS (
    SELECT *, (SELECT count(DISTINCT person_id) FROM held) AS baskets,
           count(*) OVER (PARTITION BY element) AS element_holders
    FROM held
), subsets AS (
    SELECT person_id, baskets, [element] AS ids, element_holders / baskets AS by_chance FROM shares
    UNION ALL
    SELECT s.person_id, s.baskets, list_append(ids, element),
           by_chance * element_holders / s.baskets
    FROM subsets s JOIN shares h ON h.person_id = s.person_id AND element > ids[-1]
)
SELECT ids AS element_type_ids, count(*) AS holders, count(*) / baskets AS support,
       count(*) / baskets / any_value(by_chance) AS lift
FROM subsets
WHERE len(ids) > 1
GROUP BY ids, baskets
HAVING count(*) >= 3 AND count(*) * 50 >= baskets
