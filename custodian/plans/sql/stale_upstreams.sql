-- Critical owned base tables that still feed other tables, with reach size and farthest hop.
-- requires: table_freshness, lineage_reach
WITH impact AS (
    SELECT table_full_name, count(*) AS downstream_tables, max(hops) AS farthest_hops
    FROM lineage_reach GROUP BY table_full_name
)
SELECT f.table_catalog, f.table_schema, f.table_name, f.business_owner, f.hours_since_update,
       CAST(i.downstream_tables AS BIGINT) AS downstream_tables, i.farthest_hops
FROM table_freshness f
JOIN impact i ON i.table_full_name = f.table_catalog || '.' || f.table_schema || '.' || f.table_name
WHERE f.freshness_status = 'Critical'
