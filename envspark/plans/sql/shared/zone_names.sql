-- The IANA zone names: DuckDB's list without the abbreviations that only its zone library knows.
SELECT name FROM pg_timezone_names()
WHERE name NOT LIKE 'SystemV/%'
  AND (length(name) <> 3 OR name IN
       ('CET', 'EET', 'EST', 'GMT', 'HST', 'MET', 'MST', 'PRC', 'ROC', 'ROK', 'UCT', 'UTC', 'WET'))
