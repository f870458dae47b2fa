-- The actions of earnings periods, with their period.
SELECT a.*, p.*
FROM pay_actions a
JOIN pay_periods p ON p.time_period_id = a.earn_time_period_id AND p.period_category = 'E'
