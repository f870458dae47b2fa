-- Every balance after every action, accumulated within the pay period.
-- uses: accumulated_balances
SELECT * EXCLUDE (ytd_value) FROM accumulated_balances
