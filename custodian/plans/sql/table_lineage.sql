-- The newest 500 catalog lineage edges of the window, ties broken by the other columns.
-- requires: table_lineage_full
SELECT * FROM table_lineage_full
ORDER BY event_time DESC, source_table_full_name ASC NULLS FIRST,
         target_table_full_name ASC NULLS FIRST, source_table_catalog ASC NULLS FIRST,
         source_table_schema ASC NULLS FIRST, target_table_catalog ASC NULLS FIRST,
         target_table_schema ASC NULLS FIRST, entity_type ASC NULLS FIRST
LIMIT 500
