-- Presence and Spark type name of every column the governance datasets read.
-- Nested fields are looked up inside the struct type of their parent column.
WITH required(table_name, column_name) AS (VALUES
    ('schema_registry', 'catalog_name'),
    ('schema_registry', 'schema_name'),
    ('schema_registry', 'comment'),
    ('schema_registry', 'created'),
    ('schema_tag_log', 'catalog_name'),
    ('schema_tag_log', 'schema_name'),
    ('schema_tag_log', 'tag_name'),
    ('schema_tag_log', 'tag_value'),
    ('table_registry', 'table_catalog'),
    ('table_registry', 'table_schema'),
    ('table_registry', 'table_name'),
    ('table_registry', 'table_type'),
    ('table_registry', 'last_altered'),
    ('table_registry', 'last_altered_by'),
    ('schema_grants', 'catalog_name'),
    ('schema_grants', 'schema_name'),
    ('schema_grants', 'grantee'),
    ('schema_grants', 'privilege_type'),
    ('schema_grants', 'grantor'),
    ('schema_grants', 'is_grantable'),
    ('schema_grants', 'inherited_from'),
    ('audit_log', 'event_time'),
    ('audit_log', 'event_date'),
    ('audit_log', 'user_identity.email'),
    ('audit_log', 'action_name'),
    ('audit_log', 'request_params'),
    ('audit_log', 'service_name'),
    ('audit_log', 'source_ip_address'),
    ('audit_log', 'response.status_code'),
    ('lineage_log', 'source_table_full_name'),
    ('lineage_log', 'target_table_full_name'),
    ('lineage_log', 'source_table_catalog'),
    ('lineage_log', 'source_table_schema'),
    ('lineage_log', 'target_table_catalog'),
    ('lineage_log', 'target_table_schema'),
    ('lineage_log', 'entity_type'),
    ('lineage_log', 'event_time'),
    ('lineage_log', 'event_date'),
    ('query_log', 'executed_by'),
    ('query_log', 'start_time'),
    ('query_log', 'total_duration_ms'),
    ('query_log', 'read_rows'),
    ('query_log', 'statement_text'),
    ('query_log', 'execution_status'),
    ('usage_log', 'usage_date'),
    ('usage_log', 'sku_name'),
    ('usage_log', 'billing_origin_product'),
    ('usage_log', 'usage_quantity')
), parts AS (
    SELECT table_name, column_name, split_part(column_name, '.', 1) AS top,
           nullif(split_part(column_name, '.', 2), '') AS field
    FROM required
), found AS (
    SELECT p.table_name, p.column_name, c.data_type AS top_type, p.field
    FROM parts p
    LEFT JOIN information_schema.columns c
      ON c.table_name = p.table_name AND c.column_name = p.top
), typed AS (
    SELECT table_name, column_name,
           CASE WHEN field IS NULL THEN top_type
                ELSE nullif(regexp_extract(top_type, '[(,] ?' || field || ' ([A-Z]+(\([0-9, ]+\))?)', 1), '')
           END AS duck_type
    FROM found
)
SELECT table_name, column_name, duck_type IS NOT NULL AS present,
       CASE
           WHEN duck_type IS NULL THEN NULL
           WHEN duck_type = 'VARCHAR' THEN 'string'
           WHEN duck_type = 'BIGINT' THEN 'bigint'
           WHEN duck_type = 'INTEGER' THEN 'int'
           WHEN duck_type = 'DATE' THEN 'date'
           WHEN duck_type LIKE 'TIMESTAMP%' THEN 'timestamp'
           WHEN duck_type = 'BOOLEAN' THEN 'boolean'
           WHEN duck_type = 'DOUBLE' THEN 'double'
           WHEN duck_type LIKE 'DECIMAL(%' THEN lower(replace(duck_type, ' ', ''))
           WHEN duck_type = 'MAP(VARCHAR, VARCHAR)' THEN 'map<string,string>'
           ELSE lower(duck_type)
       END AS data_type
FROM typed
