-- Every billing record beside every statement that ran on its warehouse, cost divided by time within the record.
WITH priced AS (
    SELECT u.record_id, arg_max(p.price, p.valid_from) AS price
    FROM usage_log u
    JOIN sku_prices p ON p.sku_name = u.sku_name AND p.usage_unit = u.usage_unit
        AND u.usage_date >= p.valid_from AND (p.valid_to IS NULL OR u.usage_date < p.valid_to)
    GROUP BY u.record_id
), records AS (
    SELECT record_id, usage_date, usage_metadata.warehouse_id AS warehouse_id, usage_start_time AS begins,
           usage_end_time AS ends, CAST(usage_quantity * price AS DOUBLE) AS cost
    FROM usage_log JOIN priced USING (record_id)
    WHERE usage_metadata.warehouse_id IS NOT NULL
), shares AS (
    SELECT r.record_id, q.executed_by AS user_name,
           epoch_us(least(q.end_time, r.ends)) - epoch_us(greatest(q.start_time, r.begins)) AS micros
    FROM records r JOIN query_log q
        ON q.warehouse_id = r.warehouse_id AND q.start_time < r.ends AND q.end_time > r.begins
        AND q.start_time < q.end_time
), divided AS (
    SELECT record_id, user_name, micros / sum(micros) OVER (PARTITION BY record_id) AS share FROM shares
)
SELECT r.usage_date, d.user_name, sum(r.cost * coalesce(d.share, 1)) AS list_cost
FROM records r LEFT JOIN divided d USING (record_id)
GROUP BY ALL
