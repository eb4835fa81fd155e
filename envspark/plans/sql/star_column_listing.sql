(WITH listed AS {{hourly_scores_and_flags}}
 SELECT 'staging_environmental_raw' AS table_name, * FROM {{column_fill}})
UNION ALL
(WITH listed AS {{star_dim_datetime}} SELECT 'dim_datetime', * FROM {{column_fill}})
UNION ALL
(WITH listed AS (SELECT * EXCLUDE (name_was_cut) FROM {{star_dim_location}})
 SELECT 'dim_environmental_factors', * FROM {{column_fill}})
UNION ALL
(WITH listed AS (SELECT row_number() OVER () AS fact_id, * FROM {{fact_values}})
 SELECT 'fact_environmental_conditions', * FROM {{column_fill}})
