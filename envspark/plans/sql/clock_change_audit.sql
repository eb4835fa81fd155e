WITH weather AS (SELECT DISTINCT location_id, run_at, valid_at, date FROM weather_hours),
air AS (SELECT DISTINCT location_id, run_at, valid_at, date FROM air_hours),
changes AS (
    SELECT location_id, run_at, valid_at, date,
           lag(shift) OVER (PARTITION BY location_id, run_at ORDER BY valid_at) AS offset_before,
           shift AS offset_after
    FROM (SELECT *, date_sub('second', valid_at, date) AS shift FROM weather)
    QUALIFY offset_before <> offset_after
),
paired AS (
    SELECT location_id, run_at, date, count(*) AS pairs,
           count(*) FILTER (weather.valid_at = air.valid_at) AS true_pairs
    FROM weather JOIN air USING (location_id, run_at, date)
    GROUP BY ALL
)
SELECT changes.*, IF(offset_after < offset_before, 'back', 'forward') AS kind,
       coalesce(pairs, 0) AS local_pairs, coalesce(true_pairs, 0) AS instant_pairs
FROM changes LEFT JOIN paired USING (location_id, run_at, date)
