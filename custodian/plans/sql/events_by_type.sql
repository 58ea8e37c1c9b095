-- Capped audit rows per action.
-- requires: audit_trail
SELECT action_name, CAST(count(*) AS BIGINT) AS event_count FROM audit_trail GROUP BY ALL
