WITH known AS {{current_weather}},
axis AS (
    SELECT location_id, true AS on_axis,
           unnest(generate_series(min(valid_at), max(valid_at), INTERVAL 1 HOUR)) AS valid_at
    FROM known
    GROUP BY location_id
),
series AS (SELECT * FROM axis FULL JOIN known USING (location_id, valid_at))
SELECT location_id, valid_at, run_at IS NOT NULL AS has_forecast,
       coalesce(
           last_value(COLUMNS(* EXCLUDE (location_id, on_axis, valid_at, run_at, date)) IGNORE NULLS)
               OVER (site ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           first_value(COLUMNS(* EXCLUDE (location_id, on_axis, valid_at, run_at, date)) IGNORE NULLS)
               OVER (site ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
FROM series
WINDOW site AS (PARTITION BY location_id ORDER BY valid_at)
QUALIFY on_axis
