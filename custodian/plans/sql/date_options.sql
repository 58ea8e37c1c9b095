-- Date filter choices: capped audit rows per event date.
-- requires: audit_trail
SELECT event_date, CAST(count(*) AS BIGINT) AS match_count FROM audit_trail WHERE event_date IS NOT NULL GROUP BY ALL
