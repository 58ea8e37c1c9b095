-- Owned schemas with owner, description and base-table count.
-- requires: owned_schemas
SELECT catalog_name, schema_name, business_owner, schema_description, table_count FROM owned_schemas
