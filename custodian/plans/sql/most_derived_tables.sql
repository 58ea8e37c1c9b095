-- Capped lineage edge events per target table.
-- requires: table_lineage
SELECT target_table_full_name, CAST(count(*) AS BIGINT) AS edge_count FROM table_lineage GROUP BY ALL ORDER BY edge_count DESC, target_table_full_name ASC NULLS FIRST
