-- Counter of owned base tables that are not Fresh.
-- requires: table_freshness
SELECT CAST(count(*) FILTER (WHERE freshness_status <> 'Fresh') AS BIGINT) AS freshness_issues FROM table_freshness
