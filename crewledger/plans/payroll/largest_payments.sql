-- The ten largest amounts of every element.
-- uses: paid_amounts
SELECT run_result_id, input_value_id, element_type_id, person_id, period_name, amount,
       row_number() OVER (PARTITION BY element_type_id
                          ORDER BY abs(amount) DESC, run_result_id, input_value_id) AS size_rank
FROM paid_amounts
QUALIFY size_rank <= 10
