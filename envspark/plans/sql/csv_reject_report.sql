SELECT location_id, run_at, feed, 0 AS line_no, fault AS reason, NULL AS line_text
FROM {{csv_headers}} WHERE fault IS NOT NULL
UNION ALL
SELECT location_id, run_at, feed, line_no, reason, line_text
FROM {{csv_data_lines}} WHERE reason IS NOT NULL
