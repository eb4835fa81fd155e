WITH lists AS (
    SELECT *, max(len(entries)) FILTER (variable = 'time') OVER (PARTITION BY payload_id) AS hours
    FROM {{json_lists}}
),
delivered AS (SELECT * FROM lists WHERE variable <> 'time'),
totals AS (SELECT feed, count(DISTINCT payload_id) AS payloads FROM lists GROUP BY feed)
SELECT feed, variable, unit IS NOT NULL AS in_catalog,
       count(payload_id) AS delivered,
       coalesce(max(payloads), 0) - count(payload_id) AS absent,
       count(*) FILTER (len(entries) <> hours) AS wrong_length,
       count(payload_id) FILTER (unit IS NOT NULL AND sent_unit IS DISTINCT FROM unit) AS other_unit,
       coalesce(sum(len(list_filter(entries, lambda e: json_type(e) = 'VARCHAR'))), 0)::BIGINT
           AS text_entries
FROM (SELECT * FROM delivered FULL JOIN variable_catalog USING (feed, variable))
LEFT JOIN totals USING (feed)
GROUP BY ALL
