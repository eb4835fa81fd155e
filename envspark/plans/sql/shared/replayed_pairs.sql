-- The hours of each run's last usable weather and air payload, paired on the local hour.
WITH runs AS (
    SELECT payload_id, extracted_at AS run_at, name AS timezone
    FROM {{json_documents}} JOIN {{zone_names}} ON name = (doc ->> 'timezone')
    WHERE payload_id IN (
        SELECT payload_id FROM {{json_lists}}
        WHERE variable = 'time' OR (feed, variable) IN (
            SELECT ('weather', column_name) FROM (DESCRIBE weather_hours) WHERE column_type = 'DOUBLE'
            UNION ALL
            SELECT ('air', column_name) FROM (DESCRIBE air_hours) WHERE column_type = 'DOUBLE'
        )
        GROUP BY payload_id
        HAVING count(DISTINCT len(entries)) = 1
    )
    QUALIFY payload_id = max(payload_id) OVER (PARTITION BY location_id, extracted_at, feed)
),
weather AS (
    SELECT * EXCLUDE (timezone), valid_at AT TIME ZONE 'UTC' AT TIME ZONE timezone AS date
    FROM {{json_weather_us_units}} JOIN runs USING (payload_id)
),
air AS (
    SELECT * EXCLUDE (timezone), valid_at AT TIME ZONE 'UTC' AT TIME ZONE timezone AS date
    FROM {{json_air_hours}} JOIN runs USING (payload_id)
)
SELECT location_id, run_at, date, w.valid_at AS weather_valid_at, a.valid_at AS air_valid_at,
       [w.payload_id, w.entry_no] AS weather_entry, [a.payload_id, a.entry_no] AS air_entry,
       w.* EXCLUDE (location_id, run_at, valid_at, date, payload_id, entry_no),
       a.* EXCLUDE (location_id, run_at, valid_at, date, payload_id, entry_no)
FROM weather w JOIN air a USING (location_id, run_at, date)
