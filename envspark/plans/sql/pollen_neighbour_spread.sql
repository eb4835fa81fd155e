WITH RECURSIVE days AS (
    SELECT location_id, date::DATE AS local_day,
           avg({{pollen_mean}}) FILTER ({{pollens_reported}} > 0) AS measured
    FROM {{current_air}}
    GROUP BY ALL
),
near AS (SELECT * FROM {{site_distances}} WHERE distance_km <= 20),
levels (location_id, local_day, pollen_level, fill_round) USING KEY (location_id, local_day) AS (
    SELECT *, 0 FROM days WHERE measured IS NOT NULL
    UNION ALL
    SELECT days.location_id, days.local_day, avg(known.pollen_level), max(known.fill_round) + 1
    FROM days
    ANTI JOIN recurring.levels done USING (location_id, local_day)
    JOIN near ON near.location_id = days.location_id
    JOIN recurring.levels known ON known.location_id = other_id AND known.local_day = days.local_day
    GROUP BY ALL
)
SELECT location_id, local_day, pollen_level, fill_round
FROM days LEFT JOIN levels USING (location_id, local_day)
