-- The non-empty lines of each distinct staged file.
SELECT location_id, run_at, feed, line_no::INT AS line_no, line_text,
       line_no = min(line_no) OVER (PARTITION BY location_id, run_at, feed) AS is_header
FROM (
    SELECT *, unnest(lines) AS line_text, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT DISTINCT * EXCLUDE (content), regexp_split_to_array(content, '\r?\n') AS lines
          FROM csv_files)
)
WHERE line_text <> ''
