WITH texts AS (
    SELECT location_id, run_at, line_no, date,
           nullif(cells[list_position(names, 'temperature_2m')], '') AS temperature_2m,
           nullif(cells[list_position(names, 'relative_humidity_2m')], '') AS relative_humidity_2m,
           nullif(cells[list_position(names, 'precipitation_probability')], '') AS precipitation_probability,
           nullif(cells[list_position(names, 'precipitation')], '') AS precipitation,
           nullif(cells[list_position(names, 'wind_speed_10m')], '') AS wind_speed_10m,
           nullif(cells[list_position(names, 'soil_temperature_0cm')], '') AS soil_temperature_0cm,
           nullif(cells[list_position(names, 'soil_moisture_0_to_1cm')], '') AS soil_moisture_0_to_1cm
    FROM {{csv_data_lines}}
    WHERE feed = 'weather' AND reason IS NULL
),
written AS (
    SELECT location_id, run_at, line_no,
           list_count([*COLUMNS(* EXCLUDE (location_id, run_at, line_no, date))]) AS cells
    FROM texts
)
SELECT * EXCLUDE (cells),
       (cells - list_count([*COLUMNS(* EXCLUDE (location_id, run_at, line_no, date, cells))]))::INT
           AS coerced_cells
FROM (SELECT * FROM {{csv_numbers}} JOIN written USING (location_id, run_at, line_no))
