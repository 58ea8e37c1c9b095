-- Grant records plus a USE SCHEMA grant for every reader that lacks one.
WITH req AS (
    SELECT DISTINCT catalog_name, schema_name, grantee FROM schema_grants
    WHERE privilege_type IN ('SELECT', 'ALL PRIVILEGES')
)
SELECT grantor, grantee, catalog_name, schema_name, privilege_type, is_grantable, inherited_from
FROM schema_grants
UNION ALL
SELECT 'admin', r.grantee, r.catalog_name, r.schema_name, 'USE SCHEMA', 'NO', 'NONE'
FROM req r
WHERE NOT EXISTS (SELECT 1 FROM schema_grants g WHERE g.catalog_name = r.catalog_name
                  AND g.schema_name = r.schema_name AND g.grantee = r.grantee
                  AND g.privilege_type = 'USE SCHEMA')
