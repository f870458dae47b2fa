-- The documents that differ between the end of July and the run date.
-- uses: documents_by_run
WITH today AS (SELECT * EXCLUDE (run) FROM documents_by_run WHERE run = 'august'),
     baseline AS (SELECT * EXCLUDE (run) FROM documents_by_run WHERE run = 'july')
SELECT if(Person_Id IN (SELECT Person_Id FROM baseline), 'changed', 'added') AS change_type, *
FROM (FROM today EXCEPT FROM baseline)
UNION ALL
SELECT 'removed', * FROM baseline ANTI JOIN today USING (Person_Id)
