-- Capped audit rows per user, busiest first.
-- requires: audit_trail
SELECT user_email, CAST(count(*) AS BIGINT) AS access_count FROM audit_trail GROUP BY ALL ORDER BY access_count DESC, user_email ASC NULLS FIRST
