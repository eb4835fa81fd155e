SELECT location_id, valid_at, * EXCLUDE (location_id, valid_at, is_stored),
       CASE WHEN is_stored THEN 'kept'
            WHEN bool_or(is_stored) OVER (PARTITION BY location_id) THEN 'replaced'
            ELSE 'added' END AS outcome
FROM (SELECT *, true AS is_stored FROM {{weather_rows}}
      UNION
      SELECT *, false FROM {{extract_weather_feed}})
QUALIFY rank() OVER (PARTITION BY location_id ORDER BY run_at DESC, is_stored DESC) = 1
