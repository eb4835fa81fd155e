-- One row per integer time of the air payloads whose measure arrays all fit their times.
WITH uneven AS (
    SELECT payload_id FROM {{json_lists}}
    WHERE variable = 'time' OR variable IN (
        SELECT column_name FROM (DESCRIBE air_hours) WHERE column_type = 'DOUBLE'
    )
    GROUP BY payload_id
    HAVING count(DISTINCT len(entries)) > 1
),
numbers AS (
    SELECT payload_id, entry_no, location_id, valid_at, variable, number
    FROM {{json_entries}} ANTI JOIN uneven USING (payload_id)
    WHERE feed = 'air'
)
SELECT * FROM numbers
PIVOT (max(number) FOR variable IN (
    'pm10', 'pm2_5', 'carbon_monoxide', 'ozone', 'nitrogen_dioxide', 'sulphur_dioxide', 'us_aqi',
    'us_aqi_pm2_5', 'us_aqi_pm10', 'us_aqi_nitrogen_dioxide', 'us_aqi_carbon_monoxide',
    'us_aqi_ozone', 'us_aqi_sulphur_dioxide', 'grass_pollen', 'ragweed_pollen', 'olive_pollen',
    'mugwort_pollen', 'birch_pollen', 'alder_pollen'
))
