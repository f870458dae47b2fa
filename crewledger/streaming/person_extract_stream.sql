-- Once all rows have arrived, the stored documents are the extract.
-- uses: person_extract
SELECT * FROM person_extract
