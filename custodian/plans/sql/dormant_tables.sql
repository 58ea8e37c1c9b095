-- Owned base tables that no getTable / generateTemporaryTableCredential event named in the window.
-- requires: table_freshness, audit_trail_full
SELECT f.table_catalog, f.table_schema, f.table_name, f.business_owner, f.freshness_status,
       f.last_altered, f.hours_since_update
FROM table_freshness f
WHERE NOT EXISTS (
    SELECT 1 FROM audit_trail_full a
    WHERE a.action_name IN ('getTable', 'generateTemporaryTableCredential')
      AND a.object_accessed = f.table_catalog || '.' || f.table_schema || '.' || f.table_name)
