-- Grantees with SELECT or ALL PRIVILEGES on an owned schema but no USE SCHEMA there, per owner.
WITH readers AS (
    SELECT catalog_name, schema_name, grantee, count(*) AS read_grants FROM schema_grants
    WHERE privilege_type IN ('SELECT', 'ALL PRIVILEGES') GROUP BY ALL
), users AS (
    SELECT DISTINCT catalog_name, schema_name, grantee FROM schema_grants
    WHERE privilege_type = 'USE SCHEMA'
)
SELECT t.tag_value AS business_owner, r.catalog_name, r.schema_name, r.grantee,
       CAST(r.read_grants AS BIGINT) AS read_grants
FROM readers r
JOIN schema_tag_log t ON t.catalog_name = r.catalog_name AND t.schema_name = r.schema_name
WHERE t.tag_name = 'business_owner'
  AND NOT EXISTS (SELECT 1 FROM users u WHERE u.catalog_name = r.catalog_name
                  AND u.schema_name = r.schema_name AND u.grantee = r.grantee)
