-- The ledger mappings, with their account and the sign that makes a debit positive.
SELECT lookup_code, language, meaning,
       starts_with(lookup_code, 'BAL') AND length(lookup_code) > 3 AS of_balance,
       nullif(regexp_extract(description, '^([^|]*)[|]', 1), '') AS account,
       nullif(regexp_replace(description, '^[^|]*[|]', ''), '') AS account_internal_id,
       MAP {'+': 1, '-': -1}[tag] AS direction
FROM lookup_values
WHERE lookup_type = 'LEDGER'
