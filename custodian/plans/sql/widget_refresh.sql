-- Row count of every report table.
-- requires: owner_options, schemas_owned, total_tables, total_grants, freshness_issues, schema_details, grants_by_grantee, permission_details, freshness_overview, freshness_details, date_options, total_audit_events, unique_users, access_over_time, top_accessing_users, events_by_type, audit_details, lineage_details, most_derived_tables, lineage_by_entity_type, consumption_over_time, most_active_users, queries_over_time
SELECT 'owner_options' AS widget, CAST(count(*) AS BIGINT) AS row_count FROM owner_options
UNION ALL
SELECT 'schemas_owned' AS widget, CAST(count(*) AS BIGINT) AS row_count FROM schemas_owned
UNION ALL
SELECT 'total_tables' AS widget, CAST(count(*) AS BIGINT) AS row_count FROM total_tables
UNION ALL
SELECT 'total_grants' AS widget, CAST(count(*) AS BIGINT) AS row_count FROM total_grants
UNION ALL
SELECT 'freshness_issues' AS widget, CAST(count(*) AS BIGINT) AS row_count FROM freshness_issues
UNION ALL
SELECT 'schema_details' AS widget, CAST(count(*) AS BIGINT) AS row_count FROM schema_details
UNION ALL
SELECT 'grants_by_grantee' AS widget, CAST(count(*) AS BIGINT) AS row_count FROM grants_by_grantee
UNION ALL
SELECT 'permission_details' AS widget, CAST(count(*) AS BIGINT) AS row_count FROM permission_details
UNION ALL
SELECT 'freshness_overview' AS widget, CAST(count(*) AS BIGINT) AS row_count FROM freshness_overview
UNION ALL
SELECT 'freshness_details' AS widget, CAST(count(*) AS BIGINT) AS row_count FROM freshness_details
UNION ALL
SELECT 'date_options' AS widget, CAST(count(*) AS BIGINT) AS row_count FROM date_options
UNION ALL
SELECT 'total_audit_events' AS widget, CAST(count(*) AS BIGINT) AS row_count FROM total_audit_events
UNION ALL
SELECT 'unique_users' AS widget, CAST(count(*) AS BIGINT) AS row_count FROM unique_users
UNION ALL
SELECT 'access_over_time' AS widget, CAST(count(*) AS BIGINT) AS row_count FROM access_over_time
UNION ALL
SELECT 'top_accessing_users' AS widget, CAST(count(*) AS BIGINT) AS row_count FROM top_accessing_users
UNION ALL
SELECT 'events_by_type' AS widget, CAST(count(*) AS BIGINT) AS row_count FROM events_by_type
UNION ALL
SELECT 'audit_details' AS widget, CAST(count(*) AS BIGINT) AS row_count FROM audit_details
UNION ALL
SELECT 'lineage_details' AS widget, CAST(count(*) AS BIGINT) AS row_count FROM lineage_details
UNION ALL
SELECT 'most_derived_tables' AS widget, CAST(count(*) AS BIGINT) AS row_count FROM most_derived_tables
UNION ALL
SELECT 'lineage_by_entity_type' AS widget, CAST(count(*) AS BIGINT) AS row_count FROM lineage_by_entity_type
UNION ALL
SELECT 'consumption_over_time' AS widget, CAST(count(*) AS BIGINT) AS row_count FROM consumption_over_time
UNION ALL
SELECT 'most_active_users' AS widget, CAST(count(*) AS BIGINT) AS row_count FROM most_active_users
UNION ALL
SELECT 'queries_over_time' AS widget, CAST(count(*) AS BIGINT) AS row_count FROM queries_over_time
