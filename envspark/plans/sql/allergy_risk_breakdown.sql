WITH terms AS (
    SELECT location_id, valid_at, date,
           {{pollen_mean}} AS pollen_mean, {{pollens_reported}}::INT AS pollens_reported,
           CASE WHEN pm2_5 IS NOT NULL THEN least(1, greatest(0, pm2_5 / 35)) * 25 END AS particle_points,
           CASE WHEN ozone IS NOT NULL THEN least(1, greatest(0, ozone / 70)) * 15 END AS ozone_points,
           least(1, greatest(0, pollen_mean / 200)) * 60 AS pollen_points,
           particle_points + ozone_points + pollen_points AS allergy_risk,
           [round(particle_points, 6), round(ozone_points, 6), round(pollen_points, 6)] AS points
    FROM {{current_air}}
)
SELECT * EXCLUDE (points),
       CASE WHEN allergy_risk IS NOT NULL
            THEN ['particles', 'ozone', 'pollen'][list_position(points, list_max(points))]
       END AS main_driver
FROM terms
