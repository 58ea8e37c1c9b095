-- Rows of every dataset since 2026-10-31: those of the whole platform once, the others per registered catalog.
-- requires: owned_schemas, schema_permissions, table_freshness
SELECT NULL AS catalog_name, 'owned_schemas' AS dataset, count(*) AS row_count FROM owned_schemas
UNION ALL
SELECT NULL, 'schema_permissions', count(*) FROM schema_permissions
UNION ALL
SELECT NULL, 'table_freshness', count(*) FROM table_freshness
UNION ALL
SELECT NULL, 'audit_trail_full', count(*) FROM audit_log
WHERE service_name = 'unityCatalog' AND event_date >= DATE '2026-10-31'
  AND action_name IN ('getTable', 'createTable', 'deleteTable', 'getSchema', 'createSchema', 'alterSchema',
                      'generateTemporaryTableCredential', 'updatePermissions', 'getPermissions')
UNION ALL
SELECT NULL, 'consumption', count(*)
FROM (SELECT DISTINCT usage_date, sku_name, billing_origin_product FROM usage_log WHERE usage_date >= DATE '2026-10-31')
UNION ALL
SELECT c.catalog_name, 'table_lineage_full', count(l.event_date)
FROM (SELECT DISTINCT catalog_name FROM schema_registry) c
LEFT JOIN lineage_log l ON l.event_date >= DATE '2026-10-31'
    AND (l.source_table_full_name LIKE c.catalog_name || '.%' OR l.target_table_full_name LIKE c.catalog_name || '.%')
GROUP BY c.catalog_name
UNION ALL
SELECT c.catalog_name, 'query_activity', count(DISTINCT (q.executed_by, CAST(q.start_time AS DATE))) FILTER (q.statement_id IS NOT NULL)
FROM (SELECT DISTINCT catalog_name FROM schema_registry) c
LEFT JOIN query_log q ON q.execution_status = 'FINISHED' AND q.start_time >= TIMESTAMPTZ '2026-10-31 00:00:00+00'
    AND q.statement_text LIKE '%' || c.catalog_name || '%'
GROUP BY c.catalog_name
