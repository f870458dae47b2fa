-- Amounts more than ten median absolute deviations from the median of their payroll and element.
-- uses: paid_amounts
WITH centred AS (
    SELECT *, median(amount::DECIMAL(24, 6)) OVER (PARTITION BY payroll_id, element_type_id)
               AS centre
    FROM paid_amounts
), measured AS (
    SELECT *, median(abs(amount - centre)) OVER peers AS deviation, count(*) OVER peers AS size
    FROM centred
    WINDOW peers AS (PARTITION BY payroll_id, element_type_id)
)
SELECT run_result_id, input_value_id, payroll_id, element_type_id, amount,
       centre::DOUBLE AS median_amount, deviation::DOUBLE AS spread,
       (amount - centre) / deviation AS score
FROM measured
WHERE size >= 20 AND deviation > 0 AND abs(amount - centre) > 10 * deviation
