WITH kept AS (SELECT * EXCLUDE (line_no), min(line_no) AS line_no FROM {{csv_air_cells}} GROUP BY ALL),
texts AS (
    SELECT coalesce(
        last_value(COLUMNS(*) IGNORE NULLS) OVER (file ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
        first_value(COLUMNS(*) IGNORE NULLS) OVER (file ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
    FROM kept
    WINDOW file AS (PARTITION BY location_id, run_at ORDER BY date, line_no)
)
SELECT * FROM {{csv_numbers}}
