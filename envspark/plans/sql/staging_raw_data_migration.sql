WITH raw AS (
    SELECT [payload_id, entry_no] AS place, count(*)::INT AS key_count,
           max(number) FILTER (variable = 'temperature_2m') AS temperature,
           max(number) FILTER (variable = 'us_aqi') AS air_index
    FROM {{json_entries}}
    GROUP BY ALL
),
replayed AS (WITH pairs AS {{replayed_pairs}} SELECT * FROM {{scored_pairs}})
SELECT location_id, run_at, date, temperature_2m, planting_readiness, allergy_risk,
       w.temperature AS raw_temperature, a.air_index AS raw_us_aqi,
       w.key_count AS weather_keys, a.key_count AS air_keys
FROM replayed JOIN raw w ON w.place = weather_entry JOIN raw a ON a.place = air_entry
UNION ALL BY NAME
SELECT location_id, run_at, date, temperature_2m, planting_readiness, allergy_risk
FROM {{hourly_scores_and_flags}}
