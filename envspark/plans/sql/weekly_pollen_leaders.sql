WITH weeks AS (
    SELECT location_id, date_trunc('week', date)::DATE AS week_start,
           split_part(pollen, '_', 1) AS species, count(*) AS hour_count, avg(grains) AS avg_grains,
           max(grains) AS peak_grains, first(valid_at ORDER BY grains DESC, valid_at) AS peak_at
    FROM {{current_air}} UNPIVOT (grains FOR pollen IN (COLUMNS('_pollen$')))
    GROUP BY ALL
)
SELECT *, (row_number() OVER ranking)::INT AS species_rank
FROM weeks
WINDOW ranking AS (PARTITION BY location_id, week_start ORDER BY peak_grains DESC, species)
