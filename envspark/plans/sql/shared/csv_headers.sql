-- Each distinct staged file with its normalized column names and its fault, if any.
SELECT location_id, run_at, feed,
       list(clean_name ORDER BY field_no) AS names,
       CASE WHEN count(field_no) = 0 THEN 'no_header'
            WHEN bool_or(collides) THEN 'repeated_column'
            WHEN NOT bool_or(clean_name = 'date') THEN 'no_date_column' END AS fault
FROM (SELECT DISTINCT location_id, run_at, feed FROM csv_files)
LEFT JOIN {{csv_header_normalize}} USING (location_id, run_at, feed)
GROUP BY ALL
