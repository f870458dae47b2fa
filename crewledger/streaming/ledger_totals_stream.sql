-- Debit and credit totals per period name and element mapping.
-- uses: earnings_amounts, ledger_mappings
SELECT period_name, lookup_code, count(*) AS results,
       (sum(abs(amount)) FILTER (sign(amount) = direction))::DECIMAL(28, 4) AS debit,
       (sum(abs(amount)) FILTER (sign(amount) = -direction))::DECIMAL(28, 4) AS credit
FROM earnings_amounts
JOIN ledger_mappings ON NOT of_balance AND language = 'US' AND meaning = element_name
WHERE retro_component_id IS NULL
GROUP BY ALL
