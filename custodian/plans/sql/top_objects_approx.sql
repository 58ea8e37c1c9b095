-- Exact counts of objects holding at least 1% of the uncapped audit events naming an object.
-- requires: audit_trail_full
WITH named AS (SELECT object_accessed FROM audit_trail_full WHERE object_accessed IS NOT NULL)
SELECT object_accessed, CAST(count(*) AS BIGINT) AS est_count
FROM named GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM named)
