-- The rows of `pairs`, which the enclosing query defines, scored, deduplicated and filled.
WITH scored AS {{scored_pairs}},
earliest AS (
    SELECT * EXCLUDE (weather_valid_at, air_valid_at),
           min([weather_valid_at, air_valid_at]) AS instants
    FROM scored
    GROUP BY ALL
)
SELECT location_id, run_at, date,
       coalesce(
           last_value(COLUMNS(* EXCLUDE (location_id, run_at, date, instants)) IGNORE NULLS)
               OVER (run ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           first_value(COLUMNS(* EXCLUDE (location_id, run_at, date, instants)) IGNORE NULLS)
               OVER (run ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
FROM earliest
WINDOW run AS (PARTITION BY location_id, run_at ORDER BY date, instants)
