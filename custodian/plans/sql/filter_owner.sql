-- Owned-schema rows of the sample owner.
-- requires: owned_schemas
SELECT * FROM owned_schemas WHERE business_owner = 'mira.voss@corp.example'
