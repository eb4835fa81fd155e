WITH days AS (
    SELECT location_id, date::DATE AS local_day, count(*) AS best_hours,
           max(planting_readiness) AS peak_readiness, min(date) AS first_best_hour
    FROM {{current_conditions}}
    WHERE best_overall_day_flag = 1
    GROUP BY ALL
)
SELECT location_id, (row_number() OVER ranking)::INT AS day_rank,
       local_day, best_hours, peak_readiness, first_best_hour, location_name
FROM days LEFT JOIN locations USING (location_id)
WINDOW ranking AS (
    PARTITION BY location_id ORDER BY best_hours DESC, round(peak_readiness, 6) DESC, local_day)
QUALIFY day_rank <= 3
