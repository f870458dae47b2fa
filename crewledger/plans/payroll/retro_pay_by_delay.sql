-- Retroactive pay by the period it corrects and by how many months late it came.
-- uses: paid_amounts
WITH retro AS (
    SELECT period_name, element_name,
           date_diff('month', end_date, creation_date::DATE)::INT AS delay_months,
           count(DISTINCT person_id) AS people, sum(amount)::DECIMAL(28, 4) AS retro_amount
    FROM paid_amounts
    WHERE retro_component_id IS NOT NULL
    GROUP BY ALL
), original AS (
    SELECT period_name, element_name, sum(amount) AS amount
    FROM paid_amounts
    WHERE retro_component_id IS NULL
    GROUP BY ALL
)
SELECT retro.*, coalesce(amount, 0)::DECIMAL(28, 4) AS original_amount,
       (original_amount + sum(retro_amount) OVER (
           PARTITION BY period_name, element_name ORDER BY delay_months))::DECIMAL(28, 4)
           AS restated_amount
FROM retro LEFT JOIN original USING (period_name, element_name)
