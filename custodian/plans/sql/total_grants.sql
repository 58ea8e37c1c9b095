-- Counter of grant rows on owned schemas.
-- requires: schema_permissions
SELECT CAST(count(*) AS BIGINT) AS total_grants FROM schema_permissions
