-- Tag records after upserting business_owner tags from the registry's owners.
WITH upd AS (
    SELECT DISTINCT catalog_name, schema_name, 'business_owner' AS tag_name, schema_owner AS tag_value
    FROM schema_registry WHERE schema_owner IS NOT NULL
)
SELECT catalog_name, schema_name, tag_name, tag_value FROM schema_tag_log t
WHERE NOT EXISTS (SELECT 1 FROM upd u WHERE u.catalog_name = t.catalog_name
                  AND u.schema_name = t.schema_name AND u.tag_name = t.tag_name)
UNION ALL
SELECT catalog_name, schema_name, tag_name, tag_value FROM upd
