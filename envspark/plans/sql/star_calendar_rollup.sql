SELECT location_id, coalesce(day, month, 'all') AS period,
       CASE WHEN day IS NOT NULL THEN 'day' WHEN month IS NOT NULL THEN 'month' ELSE 'all' END AS level,
       count(*) AS fact_rows,
       avg(planting_readiness) AS avg_planting_readiness, avg(allergy_risk) AS avg_allergy_risk,
       sum(best_overall_day_flag)::BIGINT AS best_overall_rows,
       sum(respiratory_risk_flag)::BIGINT AS respiratory_risk_rows
FROM (SELECT *, strftime(date, '%Y-%m') AS month, strftime(date, '%Y-%m-%d') AS day
      FROM {{hourly_scores_and_flags}} SEMI JOIN locations USING (location_id))
GROUP BY location_id, ROLLUP (month, day)
