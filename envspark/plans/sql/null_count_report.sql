WITH runs AS (
    SELECT column_name, count(*) AS cells, count(value) AS filled
    FROM {{merged_cells}}
    GROUP BY column_name, location_id, run_at
)
SELECT column_name, coalesce(sum(cells), 0)::BIGINT AS row_count,
       coalesce(sum(cells - filled), 0)::BIGINT AS null_count,
       count(*) FILTER (filled = 0) AS empty_runs,
       coalesce(sum(cells) FILTER (filled = 0), 0)::BIGINT AS unfillable_count
FROM {{merged_column_names}} LEFT JOIN runs USING (column_name)
GROUP BY column_name
