-- Each person's latest main job, with its units, manager and service dates.
-- uses: job_blocks_by_run
SELECT * EXCLUDE (run) FROM job_blocks_by_run WHERE run = 'whole'
