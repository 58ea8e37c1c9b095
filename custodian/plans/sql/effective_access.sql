-- Names that each grantee covers, itself included, and the people among them with both privileges.
WITH RECURSIVE edges AS (
    SELECT DISTINCT lower(group_name) AS holder, lower(member_name) AS name FROM group_members
), covered AS (
    SELECT DISTINCT lower(grantee) AS holder, lower(grantee) AS name FROM schema_grants
    UNION
    SELECT c.holder, e.name FROM covered c JOIN edges e ON e.holder = c.name
), held AS (
    SELECT DISTINCT g.catalog_name, g.schema_name, c.holder, c.name AS person, g.privilege_type
    FROM schema_grants g JOIN covered c ON c.holder = lower(g.grantee) WHERE contains(c.name, '@')
)
SELECT catalog_name, schema_name, person, count(DISTINCT holder) AS read_grantees, bool_or(holder = person) AS is_direct
FROM held r WHERE privilege_type IN ('SELECT', 'ALL PRIVILEGES') AND EXISTS (
    SELECT 1 FROM held u WHERE u.catalog_name = r.catalog_name AND u.schema_name = r.schema_name AND u.person = r.person
        AND u.privilege_type IN ('USE SCHEMA', 'ALL PRIVILEGES'))
GROUP BY ALL
