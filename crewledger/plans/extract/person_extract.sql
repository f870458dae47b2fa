-- One nested document per worker.
-- uses: documents_by_run
SELECT * EXCLUDE (run) FROM documents_by_run WHERE run = 'whole'
