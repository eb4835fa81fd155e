WITH hours AS (
    SELECT 'weather' AS feed, location_id, run_at, valid_at, date FROM weather_hours
    UNION
    SELECT 'air', location_id, run_at, valid_at, date FROM air_hours
),
placed AS (
    SELECT *, run_at::DATE AS window_start,
           CASE feed WHEN 'air' THEN least(window_start + 7, DATE '2026-06-05')
                ELSE window_start + 7 END AS window_end,
           CASE WHEN date::DATE < window_start THEN 'early'
                WHEN date::DATE > window_end THEN 'beyond' ELSE 'kept' END AS place
    FROM hours
)
SELECT feed, location_id, run_at, window_start, window_end,
       count(*) FILTER (place = 'early') AS early_rows,
       count(*) FILTER (place = 'beyond') AS beyond_rows,
       count(*) FILTER (place = 'kept') AS kept_rows,
       min(date) FILTER (place = 'kept') AS first_kept,
       max(date) FILTER (place = 'kept') AS last_kept
FROM placed
GROUP BY ALL
