-- One row per archive row and measure, copies and missing values included.
SELECT 'weather' AS feed, * FROM {{weather_rows}}
UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS(* EXCLUDE (location_id, run_at, valid_at, date))))
UNION ALL
SELECT 'air' AS feed, * FROM {{air_rows}}
UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS(* EXCLUDE (location_id, run_at, valid_at, date))))
