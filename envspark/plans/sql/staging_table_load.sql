SELECT location_id, run_at, count(*) AS staged_rows, min(date) AS min_date, max(date) AS max_date,
       sum(len(cells) - list_count(cells))::BIGINT AS null_cells,
       sum(list_sum(flags))::BIGINT AS flags_set,
       max(planting_readiness) AS max_planting_readiness, max(allergy_risk) AS max_allergy_risk
FROM (
    SELECT *, [*COLUMNS(* EXCLUDE (location_id, run_at, date))] AS cells, [*COLUMNS('_flag$')] AS flags
    FROM {{hourly_scores_and_flags}}
)
GROUP BY ALL
