-- Counter of owned-schema rows.
-- requires: owned_schemas
SELECT CAST(count(*) AS BIGINT) AS schemas_owned FROM owned_schemas
