-- The documents of the first baseline.
-- uses: documents_by_run
SELECT 'run_1' AS run_id, DATE '2025-06-30' AS as_of, * EXCLUDE (run)
FROM documents_by_run
WHERE run = 'june'
