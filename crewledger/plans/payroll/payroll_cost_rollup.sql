-- Employment cost by fiscal year, employer, department and element, with subtotals.
-- uses: paid_amounts, main_versions
WITH placed AS (
    SELECT year(end_date) - (month(end_date) < 8)::INT AS fiscal_year, legal_entity_id,
           organization_id, element_name, amount, p.person_id
    FROM paid_amounts p
    LEFT JOIN main_versions v
           ON v.person_id = p.person_id
          AND process_sub_date BETWEEN v.effective_start_date AND v.effective_end_date
    WHERE classification IN ('Earnings', 'Employer Charges')
    QUALIFY row_number() OVER (PARTITION BY run_result_id, input_value_id
        ORDER BY priority DESC) = 1
)
SELECT 4 - bit_count(grouping(fiscal_year, legal_entity_id, organization_id, element_name))::INT
           AS detail_level,
       fiscal_year::INT AS fiscal_year, legal_entity_id, organization_id, element_name,
       sum(amount)::DECIMAL(28, 4) AS cost, count(DISTINCT person_id) AS people
FROM placed
GROUP BY ROLLUP (placed.fiscal_year, legal_entity_id, organization_id, element_name)
HAVING count(*) > 0
