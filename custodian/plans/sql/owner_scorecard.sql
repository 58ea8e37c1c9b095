-- Per business owner: owned schemas, owned base tables, grants and non-Fresh tables.
-- requires: owned_schemas, schema_permissions, table_freshness
WITH stacked AS (
    SELECT business_owner, 1 AS s, 0 AS t, 0 AS g, 0 AS f FROM owned_schemas
    UNION ALL
    SELECT business_owner, 0, 1, 0, CASE WHEN freshness_status <> 'Fresh' THEN 1 ELSE 0 END FROM table_freshness
    UNION ALL
    SELECT business_owner, 0, 0, 1, 0 FROM schema_permissions
)
SELECT business_owner, CAST(sum(s) AS BIGINT) AS schemas_owned, CAST(sum(t) AS BIGINT) AS total_tables,
       CAST(sum(g) AS BIGINT) AS total_grants, CAST(sum(f) AS BIGINT) AS freshness_issues
FROM stacked GROUP BY business_owner
