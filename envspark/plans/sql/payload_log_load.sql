SELECT row_number() OVER (ORDER BY payload_id) AS id, payload_id,
       coalesce(extracted_at, TIMESTAMP '2026-06-15') AS extracted_at,
       doc IS NOT NULL AS is_json,
       CASE WHEN json_type(doc, '$.timezone') = 'VARCHAR' THEN doc ->> '$.timezone'
            WHEN json_type(doc, '$.reason') = 'VARCHAR' THEN doc ->> '$.reason' END AS some_value,
       CASE WHEN json_type(doc, '$.hourly.time') = 'ARRAY'
            THEN json_array_length(doc, '$.hourly.time')::INT END AS hour_count,
       CASE WHEN json_type(doc, '$.hourly_units.temperature_2m') = 'VARCHAR'
            THEN doc ->> '$.hourly_units.temperature_2m' END AS temperature_unit
FROM {{json_documents}}
