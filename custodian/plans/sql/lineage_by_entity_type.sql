-- Capped lineage edge events per entity type.
-- requires: table_lineage
SELECT entity_type, CAST(count(*) AS BIGINT) AS edge_count FROM table_lineage GROUP BY ALL
