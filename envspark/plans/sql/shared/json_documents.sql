-- Each payload with `doc`, its body if that is one valid JSON object.
SELECT * EXCLUDE (body),
       CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END
       END AS doc
FROM api_payloads
