-- One row per array entry that stands beside an integer time.
WITH entries AS (
    SELECT * EXCLUDE (entries), unnest(entries) AS entry,
           generate_subscripts(entries, 1)::INT AS entry_no
    FROM {{json_lists}}
)
SELECT e.*, try(make_timestamp(t.entry::BIGINT * 1000000)) AS valid_at,
       CASE WHEN json_type(e.entry) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(e.entry AS DOUBLE) END AS number
FROM entries e JOIN entries t USING (payload_id, entry_no)
WHERE t.variable = 'time' AND json_type(t.entry) IN ('BIGINT', 'UBIGINT')
