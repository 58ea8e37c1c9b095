-- Orders in standard spelling, each distinct row once, with the names of failing columns.
WITH spellings(word) AS (
    VALUES ('US-West'), ('US-East'), ('EMEA'), ('APAC'), ('LATAM'), ('completed'), ('pending'), ('cancelled'),
           ('Platform License'), ('Professional Services'), ('Training')
), spelt AS (
    SELECT DISTINCT order_id, customer_id, order_date, amount, coalesce(r.word, region) AS region,
           coalesce(s.word, status) AS status, coalesce(p.word, product_category) AS product_category
    FROM order_book o
    LEFT JOIN spellings r ON lower(r.word) = lower(trim(o.region)) AND lower(r.word) IN ('us-west', 'us-east', 'emea', 'apac', 'latam')
    LEFT JOIN spellings s ON lower(s.word) = lower(trim(o.status)) AND lower(s.word) IN ('completed', 'pending', 'cancelled')
    LEFT JOIN spellings p ON lower(p.word) = lower(trim(o.product_category))
        AND lower(p.word) IN ('platform license', 'professional services', 'training')
)
SELECT *, nullif(concat_ws(',',
    CASE WHEN count(*) OVER (PARTITION BY order_id) > 1 THEN 'order_id' END,
    CASE WHEN customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customer_accounts) THEN 'customer_id' END,
    CASE WHEN order_date IS NULL THEN 'order_date' END,
    CASE WHEN amount IS NULL THEN 'amount' END,
    CASE WHEN region IS NULL OR region NOT IN ('US-West', 'US-East', 'EMEA', 'APAC', 'LATAM') THEN 'region' END,
    CASE WHEN status IS NULL OR status NOT IN ('completed', 'pending', 'cancelled') THEN 'status' END,
    CASE WHEN product_category IS NULL OR product_category NOT IN ('Platform License', 'Professional Services', 'Training')
         THEN 'product_category' END), '') AS problems
FROM spelt
