-- Capped audit rows per UTC day and action.
-- requires: audit_trail
SELECT (date_trunc('day', event_time AT TIME ZONE 'UTC')) AT TIME ZONE 'UTC' AS event_day, action_name, CAST(count(*) AS BIGINT) AS event_count FROM audit_trail GROUP BY ALL
