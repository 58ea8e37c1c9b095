-- The newest 1,000 catalog-service audit events of the window, ties broken by the other columns.
-- requires: audit_trail_full
SELECT * FROM audit_trail_full
ORDER BY event_time DESC, event_date ASC NULLS FIRST, user_email ASC NULLS FIRST,
         action_name ASC NULLS FIRST, object_accessed ASC NULLS FIRST,
         service_name ASC NULLS FIRST, source_ip_address ASC NULLS FIRST,
         status_code ASC NULLS FIRST
LIMIT 1000
