WITH variants AS (
    SELECT * EXCLUDE (weather_valid_at, air_valid_at), count(*) AS copies
    FROM {{merge_feeds_local_hour}}
    GROUP BY ALL
),
hours AS (
    SELECT location_id, sum(copies) AS pairs, count(*) AS variants
    FROM variants
    GROUP BY location_id, run_at, date
)
SELECT location_id, sum(pairs)::BIGINT AS merged_rows, sum(variants)::BIGINT AS distinct_rows,
       sum(pairs - variants)::BIGINT AS duplicate_rows,
       count(*) FILTER (variants > 1) AS conflicting_hours
FROM hours
GROUP BY location_id
