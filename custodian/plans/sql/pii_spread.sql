-- requires: lineage_reach
-- Of all personal tables upstream of a table that is not personal itself, the nearest, smallest name first.
SELECT downstream_full_name AS table_full_name, hops, table_full_name AS nearest_source
FROM lineage_reach
WHERE EXISTS (SELECT 1 FROM schema_tag_log WHERE tag_name = 'pii' AND tag_value = 'true'
                AND catalog_name = split_part(table_full_name, '.', 1)
                AND schema_name = split_part(table_full_name, '.', 2))
  AND NOT EXISTS (SELECT 1 FROM schema_tag_log WHERE tag_name = 'pii' AND tag_value = 'true'
                AND catalog_name = split_part(downstream_full_name, '.', 1)
                AND schema_name = split_part(downstream_full_name, '.', 2))
QUALIFY row_number() OVER (PARTITION BY downstream_full_name ORDER BY hops, table_full_name) = 1
