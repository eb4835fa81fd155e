-- Superseded weather rows made no later than their hour, beside the final values.
SELECT early.*, final.temperature_2m AS final_temperature, final.precipitation AS final_precipitation,
       (epoch_us(early.valid_at) - epoch_us(early.run_at)) / 3600e6 AS lead_hours
FROM (SELECT DISTINCT * FROM {{weather_rows}}) early
JOIN {{current_weather}} final USING (location_id, valid_at)
WHERE early.run_at < final.run_at AND early.run_at <= early.valid_at
