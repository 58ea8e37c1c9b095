-- Reads of owned base tables whose user no grant on the schema names, directly or through groups.
WITH RECURSIVE covered(holder, name) AS (
    SELECT DISTINCT lower(grantee), lower(grantee) FROM schema_grants
    UNION
    SELECT c.holder, lower(m.member_name) FROM covered c JOIN group_members m ON lower(m.group_name) = c.name
    WHERE m.member_name IS NOT NULL
), insiders AS (
    SELECT DISTINCT g.catalog_name, g.schema_name, c.name
    FROM schema_grants g JOIN covered c ON c.holder = lower(g.grantee)
), reads AS (
    SELECT DISTINCT event_id, event_time, lower(user_identity.email) AS name, response.status_code AS status_code,
           coalesce(request_params['full_name_arg'], request_params['name']) AS object
    FROM audit_log
    WHERE service_name = 'unityCatalog' AND action_name IN ('getTable', 'generateTemporaryTableCredential')
      AND user_identity.email IS NOT NULL
), known AS (
    SELECT DISTINCT table_catalog AS catalog_name, table_schema AS schema_name,
           table_catalog || '.' || table_schema || '.' || table_name AS object
    FROM table_registry WHERE table_type IN ('MANAGED', 'EXTERNAL')
), owners AS (
    SELECT DISTINCT catalog_name, schema_name, tag_value AS business_owner
    FROM schema_tag_log WHERE tag_name = 'business_owner'
)
SELECT business_owner, CAST(event_time AS DATE) AS read_date, count(*) AS outside_reads,
       count(*) FILTER (status_code = 403) AS denied_reads, count(DISTINCT name) AS outside_users
FROM reads JOIN known USING (object) JOIN owners USING (catalog_name, schema_name)
WHERE NOT EXISTS (SELECT 1 FROM insiders i WHERE i.catalog_name = known.catalog_name
                    AND i.schema_name = known.schema_name AND i.name = reads.name)
GROUP BY ALL
