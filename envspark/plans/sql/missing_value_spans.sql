WITH framed AS (
    SELECT *,
           lag(value IGNORE NULLS) OVER series AS value_before,
           lead(value IGNORE NULLS) OVER series AS value_after,
           max(valid_at) FILTER (value IS NOT NULL) OVER series AS last_seen
    FROM {{archived_values}}
    WHERE feed = 'weather'
    WINDOW series AS (PARTITION BY location_id, run_at, variable ORDER BY valid_at)
)
SELECT location_id, run_at, variable, min(valid_at) AS first_valid_at, max(valid_at) AS last_valid_at,
       count(*) AS missing_rows, value_before, value_after,
       CASE WHEN value_before IS NULL THEN IF(value_after IS NULL, 'whole', 'leading')
            ELSE IF(value_after IS NULL, 'trailing', 'inner') END AS kind
FROM framed
WHERE value IS NULL
GROUP BY location_id, run_at, variable, last_seen, value_before, value_after
