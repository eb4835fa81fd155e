SELECT *, count(*) AS copies FROM {{weather_rows}} GROUP BY ALL
