-- The ledger journal of the chosen periods, with each balance counted once.
-- uses: journal_variants
SELECT * EXCLUDE (period_name, deduped) FROM journal_variants WHERE period_name IS NULL AND deduped
