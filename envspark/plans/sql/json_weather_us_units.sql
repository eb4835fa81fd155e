WITH uneven AS (
    SELECT payload_id FROM {{json_lists}}
    WHERE variable IN ('time', 'temperature_2m', 'relative_humidity_2m',
                       'precipitation_probability', 'precipitation', 'wind_speed_10m',
                       'soil_temperature_0cm', 'soil_moisture_0_to_1cm')
    GROUP BY payload_id
    HAVING count(DISTINCT len(entries)) > 1
),
converted AS (
    SELECT *, CASE
        WHEN variable IN ('temperature_2m', 'soil_temperature_0cm')
            THEN CASE sent_unit WHEN '°F' THEN number WHEN '°C' THEN number * 9 / 5 + 32 END
        WHEN variable = 'wind_speed_10m'
            THEN CASE sent_unit WHEN 'mph' THEN number WHEN 'km/h' THEN number / 1.609344 END
        WHEN variable = 'precipitation'
            THEN CASE sent_unit WHEN 'inch' THEN number WHEN 'mm' THEN number / 25.4 END
        ELSE number END AS value
    FROM {{json_entries}} ANTI JOIN uneven USING (payload_id)
    WHERE feed = 'weather'
)
SELECT payload_id, entry_no, location_id, valid_at,
       max(value) FILTER (variable = 'temperature_2m') AS temperature_2m,
       max(value) FILTER (variable = 'relative_humidity_2m') AS relative_humidity_2m,
       max(value) FILTER (variable = 'precipitation_probability') AS precipitation_probability,
       max(value) FILTER (variable = 'precipitation') AS precipitation,
       max(value) FILTER (variable = 'wind_speed_10m') AS wind_speed_10m,
       max(value) FILTER (variable = 'soil_temperature_0cm') AS soil_temperature_0cm,
       max(value) FILTER (variable = 'soil_moisture_0_to_1cm') AS soil_moisture_0_to_1cm
FROM converted
GROUP BY ALL
