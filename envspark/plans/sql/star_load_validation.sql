SELECT count(*) AS staging_rows, count(DISTINCT date) AS dim_datetime_rows,
       (SELECT count(*) FROM locations) AS dim_location_rows,
       count(l.location_id) AS fact_rows, count(*) - count(l.location_id) AS unloaded_rows,
       min(date) AS min_date, max(date) AS max_date
FROM {{merge_feeds_local_hour}} LEFT JOIN locations l USING (location_id)
