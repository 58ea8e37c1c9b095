-- Per user: uncapped catalog audit events, distinct objects and finished catalog queries.
-- requires: audit_trail_full, query_activity
WITH a AS (
    SELECT user_email AS "user", count(*) AS audit_events, count(DISTINCT object_accessed) AS distinct_objects
    FROM audit_trail_full WHERE user_email IS NOT NULL GROUP BY 1
), q AS (
    SELECT user_name AS "user", sum(query_count) AS finished_queries
    FROM query_activity WHERE user_name IS NOT NULL GROUP BY 1
)
SELECT coalesce(a."user", q."user") AS "user",
       CAST(coalesce(a.audit_events, 0) AS BIGINT) AS audit_events,
       CAST(coalesce(a.distinct_objects, 0) AS BIGINT) AS distinct_objects,
       CAST(coalesce(q.finished_queries, 0) AS BIGINT) AS finished_queries
FROM a FULL OUTER JOIN q ON a."user" = q."user"
