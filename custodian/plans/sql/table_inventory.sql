-- Latest write per written table; ties go to the smallest (writer, type), NULL last.
WITH ranked AS (
    SELECT target_table_catalog AS table_catalog, target_table_schema AS table_schema,
           target_table_name AS table_name, target_type AS table_type,
           event_time AS last_altered, created_by AS last_altered_by,
           row_number() OVER (PARTITION BY target_table_catalog, target_table_schema, target_table_name
                              ORDER BY event_time DESC, created_by ASC NULLS LAST,
                                       target_type ASC NULLS LAST) AS rk
    FROM lineage_log WHERE target_table_full_name IS NOT NULL
)
SELECT table_catalog, table_schema, table_name, table_type, last_altered, last_altered_by
FROM ranked WHERE rk = 1
