-- The runs of the extract: its effective day, and the last day of entry that it sees.
SELECT * FROM (VALUES
    ('whole', DATE '2025-08-28', DATE 'infinity'),
    ('june', DATE '2025-06-30', DATE '2025-06-30'),
    ('july', DATE '2025-07-31', DATE '2025-07-31'),
    ('august', DATE '2025-08-28', DATE '2025-08-28')) t(run, as_of, entered_by)
