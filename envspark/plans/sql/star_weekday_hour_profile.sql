SELECT coalesce(timezone, 'unknown') AS timezone, rpad(dayname(date), 9, ' ') AS weekday,
       hour(date)::INT AS hour, count(*) AS fact_rows, count(DISTINCT location_id) AS site_count,
       avg(best_overall_day_flag) AS best_share,
       avg(planting_readiness) AS avg_planting_readiness, avg(allergy_risk) AS avg_allergy_risk
FROM {{hourly_scores_and_flags}} JOIN locations USING (location_id)
GROUP BY ALL
