-- Each payroll run's actions per quarter of an hour.
SELECT payroll_action_id, time_bucket(INTERVAL 15 MINUTE, creation_date) AS window_start,
       count(*) AS actions, count(*) FILTER (action_status = 'C') AS completed,
       count(*) FILTER (action_status = 'E') AS failed, count(retro_component_id) AS retroactive
FROM pay_actions
GROUP BY ALL
