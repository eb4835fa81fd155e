WITH numbered AS (
    SELECT *, [*COLUMNS('_flag$')] AS state, row_number() OVER by_run AS run_no,
           count(*) OVER (PARTITION BY location_id, valid_at) AS runs
    FROM (SELECT DISTINCT * FROM {{weather_flag_rows}})
    WINDOW by_run AS (PARTITION BY location_id, valid_at ORDER BY run_at)
),
openings AS (
    SELECT * FROM numbered
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY location_id, valid_at ORDER BY run_at)
)
SELECT location_id, valid_at, (row_number() OVER by_run)::INT AS version_no, COLUMNS('_flag$'),
       run_at AS known_from, lead(run_at) OVER by_run AS known_until,
       coalesce(lead(run_no) OVER by_run, runs + 1) - run_no AS run_count
FROM openings
WINDOW by_run AS (PARTITION BY location_id, valid_at ORDER BY run_at)
