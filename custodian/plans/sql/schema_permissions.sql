-- Grants on owned schemas, one row per (grant row, owner tag row).
SELECT g.schema_name, g.grantee, g.privilege_type, g.grantor, g.is_grantable,
       g.inherited_from, t.tag_value AS business_owner
FROM schema_grants g
JOIN schema_tag_log t ON t.catalog_name = g.catalog_name AND t.schema_name = g.schema_name
WHERE t.tag_name = 'business_owner'
