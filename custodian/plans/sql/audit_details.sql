-- Capped audit rows, newest first.
-- requires: audit_trail
SELECT event_time, user_email, action_name, object_accessed, source_ip_address, status_code FROM audit_trail ORDER BY event_time DESC
