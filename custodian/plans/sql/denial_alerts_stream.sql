-- Denials of each user in the 24 hours up to every denial; three or more are an alert.
WITH denied AS (
    SELECT DISTINCT event_id, lower(user_identity.email) AS user_email, event_time
    FROM audit_log WHERE response.status_code = 403 AND user_identity.email IS NOT NULL
)
SELECT d.event_id, d.user_email, d.event_time, count(*) AS denials, min(e.event_time) AS first_denial
FROM denied d JOIN denied e ON e.user_email = d.user_email
    AND e.event_time BETWEEN d.event_time - INTERVAL 24 HOUR AND d.event_time
GROUP BY ALL HAVING count(*) >= 3
