-- Owner filter choices: owned-schema rows per business owner.
-- requires: owned_schemas
SELECT business_owner, CAST(count(*) AS BIGINT) AS match_count FROM owned_schemas GROUP BY business_owner
