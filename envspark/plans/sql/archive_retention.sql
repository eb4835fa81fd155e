SELECT location_id, count(DISTINCT run_at) AS runs_before, count(*) AS rows_before,
       count(DISTINCT run_at) FILTER (kept) AS runs_kept,
       count(DISTINCT (run_at, valid_at)) FILTER (kept) AS rows_kept,
       min(run_at) FILTER (kept) AS oldest_kept_run_at,
       count(DISTINCT valid_at) - count(DISTINCT valid_at) FILTER (kept) AS hours_lost
FROM (SELECT *, dense_rank() OVER (PARTITION BY location_id ORDER BY run_at DESC) <= 3 AS kept
      FROM air_hours)
GROUP BY location_id
