WITH errors AS (
    SELECT variable, (date_sub('hour', run_at, valid_at) // 24)::INT AS lead_day,
           value - first_value(value) OVER newest_first AS miss
    FROM {{archived_values}}
    WINDOW newest_first AS (PARTITION BY location_id, valid_at, variable ORDER BY run_at DESC)
    QUALIFY row_number() OVER newest_first > 1 AND run_at <= valid_at
)
SELECT variable, lead_day, count(*) AS pair_count, round(avg(miss), 9) AS bias,
       avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM errors
WHERE miss IS NOT NULL
GROUP BY ALL
