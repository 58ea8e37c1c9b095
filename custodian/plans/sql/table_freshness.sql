-- Owned base tables by whole hours since last change as of 2026-12-31 12:00 UTC.
WITH aged AS (
    SELECT t.table_catalog, t.table_schema, t.table_name, t.table_type, t.last_altered,
           t.last_altered_by,
           CAST(trunc((epoch_us(TIMESTAMPTZ '2026-12-31 12:00:00+00') - epoch_us(t.last_altered))
                      / 3600000000) AS BIGINT) AS hours_since_update,
           o.tag_value AS business_owner
    FROM table_registry t
    JOIN schema_tag_log o ON o.catalog_name = t.table_catalog AND o.schema_name = t.table_schema
    WHERE o.tag_name = 'business_owner' AND t.table_type IN ('MANAGED', 'EXTERNAL')
)
SELECT table_catalog, table_schema, table_name, table_type, last_altered, last_altered_by,
       hours_since_update,
       CASE WHEN hours_since_update < 24 THEN 'Fresh'
            WHEN hours_since_update < 72 THEN 'Stale'
            ELSE 'Critical' END AS freshness_status,
       business_owner
FROM aged
ORDER BY last_altered DESC NULLS LAST
