-- Registered tables named in lower-cased finished statements since 2026-12-01 UTC, counted per table.
WITH named AS (
    SELECT DISTINCT statement_id, executed_by, start_time,
           unnest(regexp_extract_all(lower(statement_text), '[a-z0-9_]+\.[a-z0-9_]+\.[a-z0-9_]+'))
               AS table_full_name
    FROM query_log
    WHERE execution_status = 'FINISHED' AND start_time >= TIMESTAMPTZ '2026-12-01 00:00:00+00'
)
SELECT table_full_name, CAST(count(*) AS BIGINT) AS statements,
       CAST(count(DISTINCT executed_by) AS BIGINT) AS users, max(start_time) AS last_queried
FROM named
WHERE table_full_name IN (SELECT lower(table_catalog || '.' || table_schema || '.' || table_name) FROM table_registry)
GROUP BY table_full_name
