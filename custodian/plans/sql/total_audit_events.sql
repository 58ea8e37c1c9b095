-- Counter of capped audit rows.
-- requires: audit_trail
SELECT CAST(count(*) AS BIGINT) AS audit_events FROM audit_trail
