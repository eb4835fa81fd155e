-- The data lines of sound files, split into trimmed cells, with the reason to reject each, if any.
SELECT *,
       CASE WHEN len(cells) <> len(names) THEN 'field_count'
            WHEN date IS NULL THEN 'bad_date' END AS reason
FROM (
    SELECT *, list_transform(string_split(line_text, ','), lambda cell: trim(cell, ' ')) AS cells,
           cells[list_position(names, 'date')] AS date_text,
           CASE WHEN strftime(try_cast(date_text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = date_text
                     AND date_text SIMILAR TO '[0-9]{4}-.*' AND date_text >= '0001'
                THEN try_cast(date_text AS TIMESTAMP) END AS date
    FROM {{csv_lines}} JOIN {{csv_headers}} USING (location_id, run_at, feed)
    WHERE fault IS NULL AND NOT is_header
)
