-- The balances that are not zero, by action and dimension.
-- uses: accumulated_balances
SELECT * FROM (
    SELECT payroll_rel_action_id, balance_name,
           unnest(['_REL_RUN', '_REL_PTD', '_REL_YTD']) AS dimension,
           unnest([run_value, ptd_value, ytd_value]) AS balance_value
    FROM accumulated_balances)
WHERE balance_value <> 0
