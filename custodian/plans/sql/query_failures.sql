-- Finished, failed and canceled statements LIKE '%prod_sales%' since 2026-12-01 per user and UTC day.
SELECT executed_by AS user_name,
       (date_trunc('day', start_time AT TIME ZONE 'UTC')) AT TIME ZONE 'UTC' AS query_date,
       CAST(count(*) FILTER (WHERE execution_status = 'FINISHED') AS BIGINT) AS finished,
       CAST(count(*) FILTER (WHERE execution_status = 'FAILED') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE execution_status = 'CANCELED') AS BIGINT) AS canceled,
       round(count(*) FILTER (WHERE execution_status = 'FAILED') / count(*), 4) AS failure_rate
FROM query_log
WHERE start_time >= TIMESTAMPTZ '2026-12-01 00:00:00+00'
  AND execution_status IN ('FINISHED', 'FAILED', 'CANCELED')
  AND statement_text LIKE '%prod_sales%'
GROUP BY ALL
