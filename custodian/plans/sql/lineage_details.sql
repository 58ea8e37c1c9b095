-- Capped catalog lineage edges, newest first.
-- requires: table_lineage
SELECT source_table_full_name, target_table_full_name, entity_type, event_time FROM table_lineage ORDER BY event_time DESC
