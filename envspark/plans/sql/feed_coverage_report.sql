SELECT location_id, run_at,
       count(w + a) AS shared_hours,
       count(w) - count(w + a) AS weather_only_hours,
       count(a) - count(w + a) AS air_only_hours,
       max(date) FILTER (w = a) AS last_shared,
       CASE WHEN count(a) = 0 THEN 'no_air' WHEN count(w) = 0 THEN 'no_weather'
            WHEN count(w + a) = count(*) THEN 'complete' ELSE 'partial' END AS status
FROM (SELECT DISTINCT location_id, run_at, date, 1 AS w FROM weather_hours)
FULL JOIN (SELECT DISTINCT location_id, run_at, date, 1 AS a FROM air_hours)
    USING (location_id, run_at, date)
GROUP BY ALL
