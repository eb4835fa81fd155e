WITH air AS (WITH texts AS {{csv_air_cells}} SELECT * EXCLUDE (line_no) FROM {{csv_numbers}}),
weather AS (SELECT * EXCLUDE (line_no, coerced_cells) FROM {{csv_weather_read}}),
pairs AS (SELECT * FROM weather JOIN air USING (location_id, run_at, date))
SELECT * FROM {{scored_pairs}}
