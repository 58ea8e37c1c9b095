-- Row counts of the demo's business tables, sized by the shared tables.
-- requires: gen_orders
SELECT 'sales_data.customers' AS table_name, CAST((SELECT count(*) FROM customer) AS BIGINT) AS row_count
UNION ALL SELECT 'sales_data.orders', (SELECT count(*) FROM orders)
UNION ALL SELECT 'marketing_data.campaigns', (SELECT count(*) FROM part)
UNION ALL SELECT 'marketing_data.leads', (SELECT count(*) FROM lineitem)
UNION ALL SELECT 'finance_data.transactions', (SELECT count(*) FROM lineitem)
UNION ALL SELECT 'finance_data.budgets', 2 * (SELECT count(*) FROM region)
UNION ALL SELECT 'hr_data.employees', (SELECT count(*) FROM supplier)
UNION ALL SELECT 'sales_data.order_summary',
    (SELECT count(*) FROM (SELECT DISTINCT region, date_trunc('month', order_date) AS m, product_category
                           FROM gen_orders))
UNION ALL SELECT 'sales_data.customer_ltv', (SELECT count(*) FROM customer)
UNION ALL SELECT 'marketing_data.campaign_roi', (SELECT count(*) FROM part)
UNION ALL SELECT 'finance_data.budget_variance', 2 * (SELECT count(*) FROM region)
