-- Distinct catalog audit events per UTC day and action, all dates.
SELECT (date_trunc('day', event_time AT TIME ZONE 'UTC')) AT TIME ZONE 'UTC' AS event_day, action_name,
       CAST(count(DISTINCT event_id) AS BIGINT) AS event_count
FROM audit_log
WHERE service_name = 'unityCatalog'
  AND action_name IN ('getTable', 'createTable', 'deleteTable', 'getSchema', 'createSchema',
                      'alterSchema', 'generateTemporaryTableCredential', 'updatePermissions',
                      'getPermissions')
GROUP BY ALL
