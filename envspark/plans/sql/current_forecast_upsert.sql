SELECT location_id, valid_at, * EXCLUDE (location_id, valid_at, is_stored),
       CASE WHEN is_stored THEN 'kept'
            WHEN bool_or(is_stored) OVER (PARTITION BY location_id, valid_at) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM (SELECT *, true AS is_stored FROM {{weather_rows}}
      UNION ALL
      SELECT *, false FROM {{extract_weather_feed}})
QUALIFY row_number() OVER (PARTITION BY location_id, valid_at ORDER BY run_at DESC, is_stored DESC) = 1
