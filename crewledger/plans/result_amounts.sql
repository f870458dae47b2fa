-- Every payroll result, with its value as an exact amount where the text is one.
SELECT *,
       CASE WHEN regexp_full_match(trim(result_value, ' '),
                                   '[+-]?([0-9]{1,12}([.][0-9]{0,4})?|[.][0-9]{1,4})')
            THEN TRY_CAST(trim(result_value, ' ') AS DECIMAL(18, 4)) END AS amount
FROM pay_results
