WITH points AS (
    SELECT location_id, lead_hours AS x, temperature_2m - final_temperature AS y
    FROM {{early_weather}}
    WHERE y IS NOT NULL
),
lines AS (
    SELECT location_id, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
    FROM points
    GROUP BY location_id
    HAVING count(*) >= 3 AND count(DISTINCT x) > 1
)
SELECT location_id, count(*) AS point_count, intercept, slope, sqrt(avg(y * y)) AS rmse_before,
       sqrt(avg((y - intercept - slope * x) ^ 2)) AS rmse_after
FROM points LEFT JOIN lines USING (location_id)
GROUP BY ALL
