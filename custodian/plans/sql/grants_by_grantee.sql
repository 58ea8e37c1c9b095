-- Grant counts per grantee and privilege, grantees by total.
-- requires: schema_permissions
SELECT grantee, privilege_type, grant_count FROM (SELECT grantee, privilege_type, CAST(count(*) AS BIGINT) AS grant_count FROM schema_permissions GROUP BY ALL) c ORDER BY sum(grant_count) OVER (PARTITION BY grantee) DESC, grantee ASC NULLS FIRST, grant_count DESC, privilege_type ASC NULLS FIRST
