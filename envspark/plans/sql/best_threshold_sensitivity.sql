WITH limits AS (
    SELECT *, unnest([30, 40, 50, 60]) AS max_allergy
    FROM (SELECT unnest([55, 60, 65, 70, 75]) AS min_readiness)
),
calm AS (
    SELECT * FROM {{current_conditions}}
    WHERE rain_expected_flag = 0 AND high_wind_flag = 0 AND poor_air_quality_flag = 0
)
SELECT min_readiness, max_allergy, count(location_id) AS best_hours,
       count(DISTINCT location_id) AS site_count,
       count(DISTINCT (location_id, date::DATE)) FILTER (location_id IS NOT NULL) AS site_days
FROM limits LEFT JOIN calm ON planting_readiness >= min_readiness AND allergy_risk <= max_allergy
GROUP BY ALL
