-- Every balance of every earnings action: its own value, period to date and fiscal year to date.
-- uses: result_amounts, earnings_actions
WITH feeds AS (
    SELECT input_value_id, unnest(balance_feeds, recursive := true) FROM pay_inputs
), fed AS (
    SELECT payroll_rel_action_id, balance_name, sum(amount::DECIMAL(28, 4) * scale) AS fed_value
    FROM result_amounts JOIN feeds USING (input_value_id)
    GROUP BY ALL
), grid AS (
    SELECT *, year(end_date) - (month(end_date) < 8)::INT AS fiscal_year,
           unnest((SELECT list_distinct(list(balance_name)) FROM feeds)) AS balance_name
    FROM earnings_actions
)
SELECT payroll_rel_action_id, balance_name,
       coalesce(fed_value, 0)::DECIMAL(28, 4) AS run_value,
       (sum(coalesce(fed_value, 0)) OVER (
           PARTITION BY payroll_relationship_id, time_period_id, balance_name
           ORDER BY action_sequence))::DECIMAL(28, 4) AS ptd_value,
       (sum(coalesce(fed_value, 0)) OVER (
           PARTITION BY payroll_relationship_id, fiscal_year, balance_name
           ORDER BY action_sequence))::DECIMAL(28, 4) AS ytd_value
FROM grid LEFT JOIN fed USING (payroll_rel_action_id, balance_name)
