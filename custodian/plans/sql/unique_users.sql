-- Counter of distinct non-NULL users among capped audit rows.
-- requires: audit_trail
SELECT CAST(count(DISTINCT user_email) AS BIGINT) AS unique_users FROM audit_trail
