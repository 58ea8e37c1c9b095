-- Counter of owned base tables.
-- requires: table_freshness
SELECT CAST(count(*) AS BIGINT) AS total_tables FROM table_freshness
