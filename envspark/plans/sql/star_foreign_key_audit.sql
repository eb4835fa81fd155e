WITH staging AS {{merge_feeds_local_hour}},
orphans AS (
    SELECT 'datetime_id' AS column_name, 'dim_datetime' AS foreign_table,
           count(*) AS orphan_rows, count(DISTINCT date) AS orphan_keys
    FROM staging WHERE date NOT IN (SELECT date FROM staging WHERE run_at < TIMESTAMP '2026-05-15')
    UNION ALL
    SELECT 'env_id', 'dim_environmental_factors', count(*), count(DISTINCT location_id)
    FROM staging WHERE location_id NOT IN (SELECT location_id FROM locations)
)
SELECT 'fact_environmental_conditions_' || column_name || '_fkey' AS constraint_name,
       'fact_environmental_conditions' AS table_name, column_name, foreign_table,
       column_name AS foreign_column, (SELECT count(*) FROM staging) AS checked_rows,
       orphan_rows, orphan_keys
FROM orphans
