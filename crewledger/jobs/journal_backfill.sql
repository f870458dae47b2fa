-- The ledger journal of every period name.
-- uses: journal_variants
SELECT * EXCLUDE (deduped) FROM journal_variants WHERE period_name IS NOT NULL AND NOT deduped
