-- One row per step of the responses in `packed`, which the enclosing query defines.
SELECT location_id, run_at, valid_at, valid_at AT TIME ZONE 'UTC' AT TIME ZONE timezone AS date,
       list_filter([COLUMNS(* EXCLUDE (location_id, run_at, timezone, step, valid_at))[step + 1]],
                   lambda entry: NOT isnan(entry))[1]
FROM (
    SELECT * EXCLUDE (step_count, time_start, time_end, interval_seconds),
           make_timestamp((time_start + step * interval_seconds) * 1000000) AS valid_at
    FROM (SELECT *, unnest(range(step_count)) AS step FROM packed)
)
