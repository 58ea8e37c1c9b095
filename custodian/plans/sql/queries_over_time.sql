-- Finished catalog queries per UTC day.
-- requires: query_activity
SELECT query_date, CAST(sum(query_count) AS BIGINT) AS query_count FROM query_activity GROUP BY ALL
