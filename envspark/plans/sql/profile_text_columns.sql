WITH texts (table_name, column_name, items) AS (
    SELECT 'locations', 'location_name', list(location_name) FROM locations
    UNION ALL SELECT 'locations', 'timezone', list(timezone) FROM locations
    UNION ALL SELECT 'weather_responses', 'timezone', list(timezone) FROM weather_responses
    UNION ALL SELECT 'weather_responses', 'error', list(error) FROM weather_responses
    UNION ALL SELECT 'air_responses', 'timezone', list(timezone) FROM air_responses
    UNION ALL SELECT 'air_responses', 'error', list(error) FROM air_responses
),
counted AS (
    SELECT table_name, column_name, item, count(item) AS uses
    FROM (SELECT table_name, column_name, unnest(list_append(items, NULL)) AS item FROM texts)
    GROUP BY ALL
)
SELECT table_name, column_name, sum(uses)::BIGINT AS value_count, count(item) AS unique_count,
       first(item ORDER BY uses DESC, item) AS top_value, nullif(max(uses), 0) AS top_count
FROM counted
GROUP BY ALL
