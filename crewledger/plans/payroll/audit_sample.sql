-- The earnings that hold a sampling point: 25,000 and every 50,000 after it.
-- uses: paid_amounts
WITH laid_out AS (
    SELECT run_result_id, input_value_id, period_name, person_id, amount,
           (sum(abs(amount)) OVER (PARTITION BY period_name ORDER BY run_result_id, input_value_id))
               ::DECIMAL(28, 4) AS cumulative
    FROM paid_amounts
    WHERE classification = 'Earnings'
)
SELECT *, floor(cumulative + 25000)::BIGINT // 50000
          - floor(cumulative - abs(amount) + 25000)::BIGINT // 50000 AS hits
FROM laid_out
WHERE hits > 0
