-- Registered schemas without an exact business_owner tag, with base tables and owner-like tags.
WITH owned AS (
    SELECT DISTINCT catalog_name, schema_name FROM schema_tag_log WHERE tag_name = 'business_owner'
), counts AS (
    SELECT table_catalog, table_schema, count(*) AS n FROM table_registry
    WHERE table_type IN ('MANAGED', 'EXTERNAL') GROUP BY ALL
), near AS (
    SELECT catalog_name, schema_name, min({'tag_name': tag_name, 'tag_value': tag_value}) AS m
    FROM schema_tag_log
    WHERE regexp_replace(lower(trim(tag_name)), '[^a-z]', '', 'g') = 'businessowner'
      AND tag_name <> 'business_owner'
    GROUP BY ALL
)
SELECT s.catalog_name, s.schema_name, s.schema_owner, CAST(coalesce(c.n, 0) AS BIGINT) AS base_tables,
       near.m.tag_name AS near_miss_tag, near.m.tag_value AS near_miss_value
FROM schema_registry s
LEFT JOIN counts c ON c.table_catalog = s.catalog_name AND c.table_schema = s.schema_name
LEFT JOIN near ON near.catalog_name = s.catalog_name AND near.schema_name = s.schema_name
WHERE NOT EXISTS (SELECT 1 FROM owned o WHERE o.catalog_name = s.catalog_name AND o.schema_name = s.schema_name)
