-- Orders summed per customer first, then given to every distinct customer row; copies of a row multiply them.
WITH spending AS (
    SELECT customer_id, count(*) AS orders, sum(amount) AS spent,
           min(order_date) AS earliest, max(order_date) AS latest
    FROM order_book WHERE customer_id IS NOT NULL GROUP BY customer_id
), people AS (
    SELECT customer_id, name, segment, region, count(*) AS copies FROM customer_accounts GROUP BY ALL
)
SELECT customer_id, name, segment, region,
       CAST(copies * coalesce(orders, 0) AS BIGINT) AS total_orders,
       CAST(copies * coalesce(spent, 0) AS DECIMAL(22, 2)) AS lifetime_value,
       earliest AS first_order_date, latest AS last_order_date
FROM people LEFT JOIN spending USING (customer_id)
