-- The money amounts of completed earnings actions.
-- uses: earnings_amounts
SELECT * FROM earnings_amounts WHERE action_status = 'C'
