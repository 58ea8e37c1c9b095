-- Owned base tables per freshness status.
-- requires: table_freshness
SELECT freshness_status, CAST(count(*) AS BIGINT) AS table_count FROM table_freshness GROUP BY ALL
