WITH fields AS (
    SELECT location_id, run_at, feed,
           generate_subscripts(string_split(line_text, ','), 1)::INT AS field_no,
           unnest(string_split(line_text, ',')) AS raw_name
    FROM {{csv_lines}}
    WHERE is_header
),
cleaned AS (
    SELECT *, regexp_replace(
        translate(lower(regexp_replace(raw_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), ' -', '__'),
        '_+', '_', 'g') AS clean_name
    FROM fields
)
SELECT c.*, count(*) OVER (PARTITION BY location_id, run_at, c.feed, clean_name) > 1 AS collides,
       clean_name = 'date' OR v.variable IS NOT NULL AS is_known
FROM cleaned c LEFT JOIN variable_catalog v ON v.feed = c.feed AND v.variable = c.clean_name
