SELECT location_id, run_at, date, w.valid_at AS weather_valid_at, a.valid_at AS air_valid_at,
       w.* EXCLUDE (location_id, run_at, valid_at, date),
       a.* EXCLUDE (location_id, run_at, valid_at, date)
FROM {{weather_rows}} w JOIN {{air_rows}} a USING (location_id, run_at, date)
