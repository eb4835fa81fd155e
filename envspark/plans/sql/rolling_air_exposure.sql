SELECT location_id, valid_at,
       avg(pm2_5) OVER one_day AS pm2_5_mean_24h, count(pm2_5) OVER one_day AS pm2_5_hours,
       avg(ozone) OVER eight_hours AS ozone_mean_8h, count(ozone) OVER eight_hours AS ozone_hours
FROM {{current_air}}
WINDOW one_day AS (PARTITION BY location_id ORDER BY valid_at
                   RANGE INTERVAL '23:59:59.999999' PRECEDING),
       eight_hours AS (PARTITION BY location_id ORDER BY valid_at
                       RANGE INTERVAL '07:59:59.999999' PRECEDING)
