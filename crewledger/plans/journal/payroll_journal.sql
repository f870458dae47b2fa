-- The ledger journal of the chosen periods.
-- uses: journal_variants
SELECT * EXCLUDE (period_name, deduped)
FROM journal_variants
WHERE period_name IS NULL AND NOT deduped
