-- Every paid amount under its element, numbered, with a running total.
-- uses: paid_amounts
SELECT run_result_id, input_value_id, element_type_id, row_number() OVER ledger AS line_number,
       amount, (sum(amount) OVER ledger)::DECIMAL(28, 4) AS running_total
FROM paid_amounts
WINDOW ledger AS (PARTITION BY element_type_id
                  ORDER BY action_sequence, run_result_id, input_value_id)
