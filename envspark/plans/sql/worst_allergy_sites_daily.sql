WITH days AS (
    SELECT location_id, date::DATE AS local_day, max(risk) AS peak_risk,
           count(*) FILTER (risk >= 60) AS risk_hours
    FROM (SELECT *, {{allergy_risk}} AS risk FROM {{current_air}})
    WHERE risk IS NOT NULL
    GROUP BY ALL
)
SELECT local_day, (row_number() OVER ranking)::INT AS site_rank,
       location_id, location_name, peak_risk, risk_hours
FROM days LEFT JOIN locations USING (location_id)
WINDOW ranking AS (
    PARTITION BY local_day ORDER BY round(peak_risk, 6) DESC, risk_hours DESC, location_id)
QUALIFY site_rank <= 10
