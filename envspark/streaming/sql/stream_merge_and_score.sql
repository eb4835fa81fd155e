WITH pairs AS (
    SELECT DISTINCT w.*, a.* EXCLUDE (location_id, run_at, valid_at, date)
    FROM {{weather_rows}} w JOIN {{air_rows}} a USING (location_id, run_at, valid_at)
)
SELECT location_id, run_at, valid_at, date, planting_readiness, allergy_risk, COLUMNS('_flag$')
FROM {{scored_pairs}}
