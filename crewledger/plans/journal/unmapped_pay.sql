-- Money that no usable ledger mapping covers.
-- uses: earnings_amounts, ledger_mappings
WITH covered AS (
    SELECT input_value_id
    FROM pay_inputs
    JOIN ledger_mappings
      ON if(of_balance, list_contains([f.balance_name FOR f IN balance_feeds], meaning),
            meaning = element_name)
    WHERE direction IS NOT NULL
)
SELECT period_name, element_name, count(*) AS results, sum(amount)::DECIMAL(28, 4) AS amount_total,
       lower(trim(element_name, ' ')) IN (SELECT lower(trim(meaning, ' ')) FROM ledger_mappings)
           AS near_match
FROM earnings_amounts ANTI JOIN covered USING (input_value_id)
WHERE retro_component_id IS NULL
GROUP BY period_name, element_name
