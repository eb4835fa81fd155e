WITH hours AS (
    SELECT DISTINCT *,
           list_count([*COLUMNS(* EXCLUDE (location_id, run_at, valid_at, date))]) AS present
    FROM {{air_rows}}
),
filled AS (
    SELECT location_id, run_at, valid_at,
           coalesce(
               last_value(COLUMNS(* EXCLUDE (location_id, run_at, valid_at)) IGNORE NULLS)
                   OVER (run ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
               first_value(COLUMNS(* EXCLUDE (location_id, run_at, valid_at)) IGNORE NULLS)
                   OVER (run ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
    FROM hours
    WINDOW run AS (PARTITION BY location_id, run_at ORDER BY valid_at)
)
SELECT * EXCLUDE (present),
       (list_count([*COLUMNS(* EXCLUDE (location_id, run_at, valid_at, date, present))])
        - present)::INT AS filled_cells
FROM filled
