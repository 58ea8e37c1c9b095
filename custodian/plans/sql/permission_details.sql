-- Grants on owned schemas.
-- requires: schema_permissions
SELECT schema_name, grantee, privilege_type, grantor, is_grantable FROM schema_permissions
