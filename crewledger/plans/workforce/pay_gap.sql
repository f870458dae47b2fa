-- Mean and median hourly pay of women and men, per employer and overall.
-- uses: women_and_men
SELECT if(grouping(legal_entity_id) = 1, 'all', 'employer') AS scope, legal_entity_id,
       count(*) FILTER (sex = 'F') AS women, count(*) FILTER (sex = 'M') AS men,
       avg(hourly) FILTER (sex = 'F') AS women_mean, avg(hourly) FILTER (sex = 'M') AS men_mean,
       median(hourly) FILTER (sex = 'F') AS women_median,
       median(hourly) FILTER (sex = 'M') AS men_median,
       women_mean / men_mean AS mean_ratio, women_median / men_median AS median_ratio
FROM women_and_men
GROUP BY ROLLUP (legal_entity_id)
