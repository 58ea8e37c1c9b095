-- Weakly connected components of the lineage graph, labelled by their smallest table name.
WITH RECURSIVE edges AS (
    SELECT DISTINCT source_table_full_name AS a, target_table_full_name AS b
    FROM lineage_log
    WHERE source_table_full_name IS NOT NULL AND target_table_full_name IS NOT NULL
), both_ways AS (
    SELECT a, b FROM edges UNION SELECT b, a FROM edges
), nodes AS (
    SELECT a AS node FROM both_ways UNION SELECT b FROM both_ways
), reached(node, label) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT w.b, r.label FROM reached r JOIN both_ways w ON w.a = r.node
), labelled AS (
    SELECT node, min(label) AS component FROM reached GROUP BY node
)
SELECT node AS table_full_name, component,
       CAST(count(*) OVER (PARTITION BY component) AS BIGINT) AS component_size
FROM labelled
