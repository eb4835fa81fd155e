SELECT column_name, count(value) AS value_count, avg(value) AS mean_value,
       stddev_samp(value) FILTER (column_name <> 'date') AS std_value, min(value) AS min_value,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max_value
FROM {{merged_column_names}} LEFT JOIN {{merged_cells}} USING (column_name)
GROUP BY column_name
