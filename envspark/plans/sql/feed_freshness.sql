WITH runs AS (
    SELECT DISTINCT feed, location_id, run_at, landed_at, error IS NULL AND has_body AS succeeded
    FROM {{all_responses}}
),
successes AS (
    SELECT location_id, feed, max(run_at) FILTER (succeeded) AS last_success_at
    FROM (SELECT location_id, unnest(['weather', 'air']) AS feed FROM locations)
    LEFT JOIN runs USING (location_id, feed)
    GROUP BY ALL
),
aged AS (
    SELECT *, date_sub('second', last_success_at, (SELECT max(landed_at) FROM runs)) AS age_seconds
    FROM successes
)
SELECT *,
       (SELECT count(*) FROM runs r
        WHERE r.location_id = s.location_id AND r.feed = s.feed AND NOT succeeded
          AND (last_success_at IS NULL OR run_at > last_success_at)) AS failures_since,
       age_seconds <= 7 * 86400 IS NOT TRUE AS is_expired
FROM aged s
