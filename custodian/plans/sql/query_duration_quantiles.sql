-- Exact nearest-rank median and 95th percentile of finished-query duration per user.
WITH f AS (
    SELECT executed_by, total_duration_ms,
           row_number() OVER (PARTITION BY executed_by ORDER BY total_duration_ms) AS rk,
           count(*) OVER (PARTITION BY executed_by) AS n
    FROM query_log WHERE execution_status = 'FINISHED' AND total_duration_ms IS NOT NULL
)
SELECT executed_by, CAST(max(n) AS BIGINT) AS query_count,
       CAST(max(total_duration_ms) FILTER (WHERE rk = greatest(1, ceil(0.5 * n))) AS BIGINT) AS p50_ms,
       CAST(max(total_duration_ms) FILTER (WHERE rk = greatest(1, ceil(0.95 * n))) AS BIGINT) AS p95_ms
FROM f GROUP BY executed_by
