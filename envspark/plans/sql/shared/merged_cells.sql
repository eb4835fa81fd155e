-- One row per merged row and profiled column, nulls included, with `date` as epoch seconds.
SELECT *
FROM (SELECT location_id, run_at, epoch(date) AS date,
             COLUMNS(* EXCLUDE (location_id, run_at, date))::DOUBLE
      FROM {{hourly_scores_and_flags}})
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (location_id, run_at))))
