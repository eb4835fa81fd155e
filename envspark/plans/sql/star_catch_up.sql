WITH staging AS (
    SELECT *, run_at >= TIMESTAMP '2026-05-15' OR EXISTS (
        SELECT * FROM late_hours l
        WHERE l.location_id = s.location_id AND l.run_at = s.run_at AND feed IN ('weather', 'air')
          AND arrived_at >= TIMESTAMP '2026-05-15'
          AND s.date BETWEEN coalesce(first_date, s.date) AND coalesce(last_date, s.date)
    ) AS is_late
    FROM {{hourly_scores_and_flags}} s
),
times AS (
    SELECT date, row_number() OVER (ORDER BY min(is_late), date) AS datetime_id
    FROM staging GROUP BY date
),
sites AS (
    SELECT *, row_number() OVER (ORDER BY is_new, location_id) AS env_id
    FROM (SELECT location_id, registered_at >= TIMESTAMP '2026-05-15' IS TRUE AS is_new
          FROM locations LEFT JOIN site_registrations USING (location_id))
)
SELECT location_id, run_at, date, env_id, datetime_id,
       count(*) FILTER (NOT (is_late OR is_new)) AS first_load_facts,
       count(*) FILTER (is_late OR is_new) AS added_facts,
       max(planting_readiness) AS max_planting_readiness, max(allergy_risk) AS max_allergy_risk
FROM staging JOIN times USING (date) JOIN sites USING (location_id)
GROUP BY ALL
