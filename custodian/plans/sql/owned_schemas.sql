-- Owned schemas: one row per (registry row, exact business_owner tag row), with base-table counts.
WITH owners AS (
    SELECT catalog_name, schema_name, tag_value AS business_owner
    FROM schema_tag_log WHERE tag_name = 'business_owner'
), counts AS (
    SELECT table_catalog, table_schema, count(*) AS n
    FROM table_registry WHERE table_type IN ('MANAGED', 'EXTERNAL')
    GROUP BY table_catalog, table_schema
)
SELECT o.catalog_name, o.schema_name, o.business_owner,
       s.comment AS schema_description, s.created AS schema_created,
       CAST(coalesce(c.n, 0) AS BIGINT) AS table_count
FROM owners o
JOIN schema_registry s ON s.catalog_name = o.catalog_name AND s.schema_name = o.schema_name
LEFT JOIN counts c ON c.table_catalog = o.catalog_name AND c.table_schema = o.schema_name
