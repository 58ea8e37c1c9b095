-- Distinct table-to-table edges with first and last sighting and distinct records.
SELECT source_table_full_name, target_table_full_name, min(event_time) AS first_seen,
       max(event_time) AS last_seen, CAST(count(DISTINCT record_id) AS BIGINT) AS sightings
FROM lineage_log
WHERE source_table_full_name IS NOT NULL AND target_table_full_name IS NOT NULL
GROUP BY ALL
