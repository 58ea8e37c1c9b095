-- One clean row per distinct event_id among rows with event_id, event_time and event_date.
SELECT DISTINCT ON (event_id)
       event_id, event_time, event_date, user_identity.email AS user_email, action_name,
       service_name, coalesce(request_params['full_name_arg'], request_params['name']) AS object_accessed,
       source_ip_address, response.status_code AS status_code
FROM audit_log
WHERE event_id IS NOT NULL AND event_time IS NOT NULL AND event_date IS NOT NULL
