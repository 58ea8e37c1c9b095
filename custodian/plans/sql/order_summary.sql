-- Orders per region, UTC month and product category with revenue and status counts.
WITH g AS (
    SELECT region, CAST(date_trunc('month', order_date) AS TIMESTAMP) AT TIME ZONE 'UTC' AS month,
           product_category, count(*) AS order_count, sum(amount) AS total_revenue,
           CAST(sum(amount) * 100 AS HUGEINT) AS cents, count(amount) AS n,
           count(*) FILTER (WHERE status = 'completed') AS completed_orders,
           count(*) FILTER (WHERE status = 'cancelled') AS cancelled_orders
    FROM order_book GROUP BY ALL
)
SELECT region, month, product_category, CAST(order_count AS BIGINT) AS order_count,
       CAST(total_revenue AS DECIMAL(22, 2)) AS total_revenue,
       CASE WHEN n = 0 THEN NULL
            ELSE CAST(sign(cents) * ((2 * abs(cents) * 10000 + n) // (2 * n)) AS DECIMAL(38, 0))
                 / 1000000 END::DECIMAL(16, 6) AS avg_order_value,
       CAST(completed_orders AS BIGINT) AS completed_orders,
       CAST(cancelled_orders AS BIGINT) AS cancelled_orders
FROM g
