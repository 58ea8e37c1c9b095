-- Finished statements LIKE '%prod_sales%' since 2026-12-01 UTC, per user and UTC day.
SELECT executed_by AS user_name,
       (date_trunc('day', start_time AT TIME ZONE 'UTC')) AT TIME ZONE 'UTC' AS query_date,
       CAST(count(*) AS BIGINT) AS query_count,
       CAST(CAST(sum(total_duration_ms) AS DECIMAL(38, 0)) / 1000 AS DECIMAL(27, 6)) AS total_duration_secs,
       CAST(sum(read_rows) AS BIGINT) AS total_rows_read
FROM query_log
WHERE execution_status = 'FINISHED'
  AND start_time >= TIMESTAMPTZ '2026-12-01 00:00:00+00'
  AND statement_text LIKE '%prod_sales%'
GROUP BY ALL
ORDER BY query_date DESC
