-- Events of each user in order; one more than 30 minutes after the last opens a session.
WITH events AS (
    SELECT DISTINCT event_id, lower(user_identity.email) AS user_email, event_time,
           response.status_code AS status_code, source_ip_address
    FROM audit_log WHERE user_identity.email IS NOT NULL
), marked AS (
    SELECT *, CASE WHEN event_time - lag(event_time) OVER in_order <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
    FROM events WINDOW in_order AS (PARTITION BY user_email ORDER BY event_time, event_id)
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY user_email ORDER BY event_time, event_id ROWS UNBOUNDED PRECEDING) AS session
    FROM marked
)
SELECT user_email, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS event_count,
       count(*) FILTER (status_code = 403) AS denied_count, count(DISTINCT source_ip_address) AS address_count
FROM numbered GROUP BY user_email, session
