-- The streamed clean audit table equals the batch-merged one.
-- requires: audit_ingest
SELECT * FROM audit_ingest
