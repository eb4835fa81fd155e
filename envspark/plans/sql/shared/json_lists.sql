-- One row per array under `hourly`, of the payloads that have the array `time` there.
SELECT payload_id, location_id, feed, variable,
       json_extract(json_extract(doc, '$.hourly."' || variable || '"'), '$[*]') AS entries,
       CASE WHEN json_type(doc, '$.hourly_units."' || variable || '"') = 'VARCHAR'
            THEN json_extract_string(doc, '$.hourly_units."' || variable || '"') END AS sent_unit
FROM (
    SELECT *, unnest(json_keys(doc, '$.hourly')) AS variable
    FROM {{json_documents}}
    WHERE json_type(doc, '$.hourly.time') = 'ARRAY'
)
WHERE json_type(doc, '$.hourly."' || variable || '"') = 'ARRAY'
