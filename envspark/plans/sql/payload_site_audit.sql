WITH members AS (
    SELECT payload_id, location_id, feed,
           list_transform(
               json_extract(doc, ['$.latitude', '$.longitude', '$.elevation']),
               lambda value: CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                                  THEN try_cast(value AS DOUBLE) END
           ) AS place,
           CASE WHEN json_type(doc, '$.timezone') = 'VARCHAR' THEN doc ->> '$.timezone' END AS zone
    FROM {{json_documents}}
),
totals AS (
    SELECT location_id, feed, count(*) AS payloads, count(placed_id) AS placed_payloads,
           max(placed_id) AS payload_id
    FROM (SELECT *, IF(abs(place[1]) <= 90 AND abs(place[2]) <= 180, payload_id, NULL) AS placed_id
          FROM members)
    GROUP BY location_id, feed
)
SELECT location_id, feed, payloads, placed_payloads,
       place[1] AS served_latitude, place[2] AS served_longitude, place[3] AS served_elevation,
       zone AS served_timezone,
       CASE WHEN isfinite(latitude + longitude + place[1]) THEN
           CASE WHEN abs(latitude) <= 90 AND abs(longitude) <= 180 THEN
               2 * 6371 * asin(least(1, sqrt(sin(radians(place[1] - latitude) / 2) ^ 2
                   + cos(radians(place[1])) * cos(radians(latitude))
                   * sin(radians(place[2] - longitude) / 2) ^ 2)))
           END
       END AS distance_km,
       CASE WHEN isfinite(place[3] - elevation) THEN place[3] - elevation END AS elevation_difference,
       zone = timezone AS same_timezone
FROM totals
LEFT JOIN members USING (location_id, feed, payload_id)
LEFT JOIN locations USING (location_id)
