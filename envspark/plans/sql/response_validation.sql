WITH checked AS (
    SELECT *, ceil((time_end::HUGEINT - time_start) / interval_seconds) AS steps,
           CASE WHEN error IS NOT NULL THEN 'request_failed'
                WHEN NOT has_body THEN 'no_body'
                WHEN timezone IS NULL OR timezone NOT IN {{zone_names}} THEN 'bad_timezone'
                WHEN (interval_seconds > 0 AND time_end > time_start) IS NOT TRUE THEN 'no_steps'
                WHEN len(list_filter(lists, lambda l: len(l) = steps)) < len(lists) THEN 'bad_length'
                ELSE 'ok' END AS status
    FROM {{all_responses}}
)
SELECT feed, location_id, run_at, count(*) AS deliveries, status,
       CASE WHEN status = 'ok' THEN steps::INT END AS step_count,
       CASE WHEN status = 'ok' THEN len(list_filter(flatten(lists), lambda v: v IS NULL OR isnan(v)))
       END AS missing_values
FROM checked
GROUP BY ALL
