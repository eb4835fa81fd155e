WITH hours AS (
    SELECT date AS timestamp_local, min(load_no) AS added_in_load,
           count(l.location_id) FILTER (load_no = 1) AS first_load_facts,
           count(l.location_id) FILTER (load_no = 2) AS second_load_facts
    FROM (SELECT *, IF(run_at < TIMESTAMP '2026-05-15', 1, 2) AS load_no
          FROM {{merge_feeds_local_hour}})
    LEFT JOIN locations l USING (location_id)
    GROUP BY date
)
SELECT timestamp_local, row_number() OVER (ORDER BY added_in_load, timestamp_local) AS datetime_id,
       added_in_load, first_load_facts, second_load_facts
FROM hours
