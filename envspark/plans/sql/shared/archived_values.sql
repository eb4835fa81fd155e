-- One row per distinct archive row and measure, missing values included.
SELECT DISTINCT * FROM {{repeated_values}}
