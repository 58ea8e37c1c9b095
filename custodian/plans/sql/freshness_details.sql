-- Owned base tables with age, status and last writer.
-- requires: table_freshness
SELECT table_schema, table_name, last_altered, hours_since_update, freshness_status, last_altered_by FROM table_freshness ORDER BY last_altered DESC NULLS LAST
