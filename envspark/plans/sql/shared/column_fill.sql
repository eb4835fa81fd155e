-- Each column of `listed`, which the enclosing query defines, with its type and counts.
SELECT column_name,
       CASE about.kind WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(about.kind) END AS data_type,
       about.total AS table_rows, about.filled AS filled_rows
FROM (SELECT {kind: typeof(any_value(COLUMNS(*))), total: count(*), filled: count(COLUMNS(*))}
      FROM listed)
UNPIVOT (about FOR column_name IN (COLUMNS(*)))
