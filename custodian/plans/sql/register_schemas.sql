-- The registry plus every (catalog, schema) that tables use but the registry lacks.
SELECT catalog_name, schema_name, comment, created FROM schema_registry
UNION ALL
SELECT DISTINCT t.table_catalog, t.table_schema, CAST(NULL AS VARCHAR),
       TIMESTAMPTZ '2026-12-31 12:00:00+00'
FROM table_registry t
WHERE NOT EXISTS (SELECT 1 FROM schema_registry s
                  WHERE s.catalog_name = t.table_catalog AND s.schema_name = t.table_schema)
