WITH marked AS (
    SELECT *, valid_at - INTERVAL 1 HOUR IS DISTINCT FROM
              lag(valid_at) OVER (PARTITION BY location_id ORDER BY valid_at) AS opens
    FROM {{current_conditions}}
    WHERE best_overall_day_flag = 1
)
SELECT location_id, min(valid_at) AS first_valid_at, max(valid_at) AS last_valid_at,
       arg_min(date, valid_at) AS local_start, count(*) AS hour_count,
       avg(planting_readiness) AS avg_planting_readiness, max(allergy_risk) AS max_allergy_risk
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY location_id ORDER BY valid_at) AS window_no
      FROM marked)
GROUP BY location_id, window_no
HAVING count(*) >= 3
