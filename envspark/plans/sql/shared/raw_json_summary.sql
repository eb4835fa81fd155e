-- The staged air readings without `raw_data`, whose spelling is open.
SELECT payload_id, entry_no, location_id, valid_at,
       max(number) FILTER (variable = 'us_aqi') AS us_aqi,
       max(number) FILTER (variable = 'pm2_5') AS pm2_5,
       count(*)::INT AS raw_keys,
       (count(*) FILTER (coalesce(json_type(entry), 'NULL') = 'NULL'))::INT AS raw_nulls
FROM {{json_entries}}
WHERE feed = 'air'
GROUP BY ALL
