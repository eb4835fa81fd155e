-- The rows of `texts`, which the enclosing query defines, with finite numbers for their cells.
SELECT location_id, run_at, line_no, date,
       nullif(nullif(
           try_cast(regexp_extract(COLUMNS(* EXCLUDE (location_id, run_at, line_no, date)),
                                   '^' || {{decimal_pattern}} || '$') AS DOUBLE),
           'inf'::DOUBLE), '-inf'::DOUBLE)
FROM texts
