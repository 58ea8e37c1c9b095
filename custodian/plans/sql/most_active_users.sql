-- Finished catalog queries per user, most active first.
-- requires: query_activity
SELECT user_name, CAST(sum(query_count) AS BIGINT) AS query_count FROM query_activity GROUP BY ALL ORDER BY query_count DESC, user_name ASC NULLS FIRST
