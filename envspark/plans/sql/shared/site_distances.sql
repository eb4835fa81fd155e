-- The great-circle distance between every two different sites that have valid coordinates.
WITH placed AS (
    SELECT location_id, radians(latitude) AS lat, radians(longitude) AS lon
    FROM locations
    WHERE NOT isnan(latitude + longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180
)
SELECT a.location_id, b.location_id AS other_id,
       2 * 6371 * asin(least(1, sqrt(sin((a.lat - b.lat) / 2) ^ 2
           + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ^ 2))) AS distance_km
FROM placed a JOIN placed b ON a.location_id <> b.location_id
