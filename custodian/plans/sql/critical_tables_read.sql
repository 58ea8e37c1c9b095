-- Critical owned base tables named by getTable / generateTemporaryTableCredential audit events.
-- requires: table_freshness, audit_trail_full
WITH reads AS (
    SELECT object_accessed, count(*) AS read_events, count(DISTINCT user_email) AS readers
    FROM audit_trail_full
    WHERE action_name IN ('getTable', 'generateTemporaryTableCredential') AND object_accessed IS NOT NULL
    GROUP BY 1
)
SELECT f.table_catalog, f.table_schema, f.table_name, f.business_owner, f.hours_since_update,
       CAST(r.read_events AS BIGINT) AS read_events, CAST(r.readers AS BIGINT) AS readers
FROM table_freshness f
JOIN reads r ON r.object_accessed = f.table_catalog || '.' || f.table_schema || '.' || f.table_name
WHERE f.freshness_status = 'Critical'
