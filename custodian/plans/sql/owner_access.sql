-- Uncapped catalog audit events per business owner of the object's schema and per user.
-- requires: audit_trail_full
WITH scoped AS (
    SELECT user_email, object_accessed, event_time,
           split_part(object_accessed, '.', 1) AS catalog_name,
           split_part(object_accessed, '.', 2) AS schema_name
    FROM audit_trail_full WHERE user_email IS NOT NULL AND object_accessed IS NOT NULL
), per_schema AS (
    SELECT catalog_name, schema_name, user_email, count(*) AS n,
           count(DISTINCT object_accessed) AS objects, max(event_time) AS last
    FROM scoped GROUP BY ALL
)
SELECT t.tag_value AS business_owner, p.user_email, CAST(sum(p.n) AS BIGINT) AS access_events,
       CAST(sum(p.objects) AS BIGINT) AS distinct_objects, max(p.last) AS last_access
FROM per_schema p
JOIN (SELECT DISTINCT catalog_name, schema_name, tag_value FROM schema_tag_log
      WHERE tag_name = 'business_owner') t
  ON t.catalog_name = p.catalog_name AND t.schema_name = p.schema_name
GROUP BY t.tag_value, p.user_email
