-- One row per distinct record_id among records naming at least one edge end.
SELECT DISTINCT ON (record_id)
       record_id, event_time, event_date, entity_type, entity_id, source_table_full_name,
       source_table_catalog, source_table_schema, source_path, target_table_full_name,
       target_table_catalog, target_table_schema, target_path
FROM lineage_log
WHERE record_id IS NOT NULL AND event_date IS NOT NULL
  AND coalesce(source_table_full_name, source_path, target_table_full_name, target_path) IS NOT NULL
