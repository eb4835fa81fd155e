WITH RECURSIVE poor AS (
    SELECT location_id, date::DATE AS local_day, count(*) AS poor_hours,
           row_number() OVER (ORDER BY local_day, location_id) AS id
    FROM {{current_air}}
    WHERE us_aqi > 100
    GROUP BY location_id, local_day
),
near AS (
    SELECT location_id, other_id FROM {{site_distances}} WHERE distance_km <= 30
    UNION
    SELECT location_id, location_id FROM poor
),
links AS (
    SELECT a.id AS source, b.id AS target
    FROM poor a JOIN near USING (location_id) JOIN poor b ON b.location_id = other_id
    WHERE abs(a.local_day - b.local_day) <= 1
),
reachable AS (
    SELECT id, id AS reached FROM poor
    UNION
    SELECT id, target FROM reachable JOIN links ON source = reached
)
SELECT p.location_id, p.local_day, p.poor_hours,
       opening.local_day AS event_day, opening.location_id AS event_location_id,
       count(*) OVER event AS event_site_days, count(DISTINCT p.location_id) OVER event AS event_sites
FROM poor p
JOIN (SELECT id, min(reached) AS first_id FROM reachable GROUP BY id) USING (id)
JOIN poor opening ON opening.id = first_id
WINDOW event AS (PARTITION BY first_id)
