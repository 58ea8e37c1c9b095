-- Catalog-service audit events dated on or after 2026-12-01, uncapped.
SELECT event_time, event_date, user_identity.email AS user_email, action_name,
       coalesce(request_params['full_name_arg'], request_params['name']) AS object_accessed,
       service_name, source_ip_address, response.status_code AS status_code
FROM audit_log
WHERE service_name = 'unityCatalog'
  AND action_name IN ('getTable', 'createTable', 'deleteTable', 'getSchema', 'createSchema',
                      'alterSchema', 'generateTemporaryTableCredential', 'updatePermissions',
                      'getPermissions')
  AND event_date >= DATE '2026-12-01'
