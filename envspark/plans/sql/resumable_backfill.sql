WITH merged AS (
    SELECT run_at::DATE AS run_day, IF(run_day < DATE '2026-05-15', 1, 2) AS attempt,
           count(DISTINCT (location_id, run_at)) AS run_count, count(*) AS merged_rows
    FROM {{merge_feeds_local_hour}}
    GROUP BY ALL
),
written AS (
    SELECT run_at::DATE AS run_day, count(*) AS written_rows,
           sum(best_overall_day_flag)::BIGINT AS best_overall_hours
    FROM {{transform_clean_hours}}
    GROUP BY ALL
)
SELECT * FROM merged JOIN written USING (run_day)
