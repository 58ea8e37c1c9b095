-- Fewest hops from every table to every table downstream of it, over distinct named edges.
-- Walks are extended one edge at a time up to the number of tables, the longest a shortest
-- path or cycle can be; UNION keeps each (table, downstream, hops) once.
WITH RECURSIVE edges AS (
    SELECT DISTINCT source_table_full_name AS src, target_table_full_name AS dst
    FROM lineage_log
    WHERE source_table_full_name IS NOT NULL AND target_table_full_name IS NOT NULL
), bound AS (
    SELECT count(*) AS n FROM (SELECT src FROM edges UNION SELECT dst FROM edges)
), walks(table_full_name, downstream_full_name, hops) AS (
    SELECT src, dst, 1 FROM edges
    UNION
    SELECT w.table_full_name, e.dst, w.hops + 1
    FROM walks w JOIN edges e ON e.src = w.downstream_full_name
    WHERE w.hops < (SELECT n FROM bound)
)
SELECT table_full_name, downstream_full_name, CAST(min(hops) AS INTEGER) AS hops
FROM walks GROUP BY table_full_name, downstream_full_name
