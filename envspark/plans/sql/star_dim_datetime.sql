SELECT row_number() OVER (ORDER BY date) AS datetime_id, date AS timestamp_local,
       year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day,
       hour(date)::INT AS hour, rpad(dayname(date), 9, ' ') AS weekday
FROM (SELECT DISTINCT date FROM weather_hours JOIN air_hours USING (location_id, run_at, date))
