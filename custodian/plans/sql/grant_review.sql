-- Names that each grantee covers, by walking down group membership; then people and readers per grant.
WITH RECURSIVE covered(holder, name) AS (
    SELECT DISTINCT lower(grantee), lower(grantee) FROM schema_grants
    UNION
    SELECT c.holder, lower(m.member_name) FROM covered c JOIN group_members m ON lower(m.group_name) = c.name
    WHERE m.member_name IS NOT NULL
), reads AS (
    SELECT lower(user_identity.email) AS name, event_time,
           coalesce(request_params['full_name_arg'], request_params['name']) AS object
    FROM audit_log
    WHERE service_name = 'unityCatalog' AND action_name IN ('getTable', 'generateTemporaryTableCredential')
      AND response.status_code IS DISTINCT FROM 403
), used AS (
    SELECT split_part(object, '.', 1) AS catalog_name, split_part(object, '.', 2) AS schema_name, name,
           max(event_time) AS last_read
    FROM reads WHERE len(string_split(object, '.')) >= 3 GROUP BY ALL
), grants AS (
    SELECT DISTINCT catalog_name, schema_name, grantee FROM schema_grants
    WHERE privilege_type IN ('SELECT', 'ALL PRIVILEGES')
)
SELECT g.catalog_name, g.schema_name, g.grantee, count(DISTINCT c.name) AS people,
       count(DISTINCT u.name) AS readers, max(u.last_read) AS last_read
FROM grants g
LEFT JOIN covered c ON c.holder = lower(g.grantee) AND contains(c.name, '@')
LEFT JOIN used u ON u.catalog_name = g.catalog_name AND u.schema_name = g.schema_name AND u.name = c.name
GROUP BY ALL
