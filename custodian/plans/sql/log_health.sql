-- Rows of each log dated on or after 2026-12-30.
SELECT 'audit' AS system_table, CAST(count(*) AS BIGINT) AS row_count
FROM audit_log WHERE event_date >= DATE '2026-12-30'
UNION ALL
SELECT 'table_lineage', CAST(count(*) AS BIGINT)
FROM lineage_log WHERE event_date >= DATE '2026-12-30'
