-- The names of the profiled columns.
SELECT column_name
FROM (SELECT count(COLUMNS(* EXCLUDE (location_id, run_at))) FROM {{hourly_scores_and_flags}})
UNPIVOT (filled FOR column_name IN (COLUMNS(*)))
