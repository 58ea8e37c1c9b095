-- Row count of every governance dataset.
-- requires: owned_schemas, schema_permissions, table_freshness, audit_trail, table_lineage, query_activity, consumption
SELECT 'owned_schemas' AS dataset, CAST(count(*) AS BIGINT) AS row_count FROM owned_schemas
UNION ALL
SELECT 'schema_permissions' AS dataset, CAST(count(*) AS BIGINT) AS row_count FROM schema_permissions
UNION ALL
SELECT 'table_freshness' AS dataset, CAST(count(*) AS BIGINT) AS row_count FROM table_freshness
UNION ALL
SELECT 'audit_trail' AS dataset, CAST(count(*) AS BIGINT) AS row_count FROM audit_trail
UNION ALL
SELECT 'table_lineage' AS dataset, CAST(count(*) AS BIGINT) AS row_count FROM table_lineage
UNION ALL
SELECT 'query_activity' AS dataset, CAST(count(*) AS BIGINT) AS row_count FROM query_activity
UNION ALL
SELECT 'consumption' AS dataset, CAST(count(*) AS BIGINT) AS row_count FROM consumption
