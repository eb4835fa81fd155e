WITH alerts AS (
    SELECT *, coalesce(valid_at > lag(valid_at) OVER site + INTERVAL 3 HOURS, true) AS opens
    FROM (SELECT *, {{allergy_risk}} AS risk FROM {{current_air}})
    WHERE risk >= 60
    WINDOW site AS (PARTITION BY location_id ORDER BY valid_at)
)
SELECT location_id, min(valid_at) AS first_valid_at, max(valid_at) AS last_valid_at,
       count(*) AS alert_hours, max(risk) AS peak_risk,
       first(valid_at ORDER BY round(risk, 6) DESC, valid_at) AS peak_at,
       count(*) FILTER (us_aqi > 100) AS poor_air_hours
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY location_id ORDER BY valid_at) AS episode
      FROM alerts)
GROUP BY location_id, episode
