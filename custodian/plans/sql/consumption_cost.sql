-- Quantity per day, SKU, unit and product at the price that was valid and began last.
WITH totals AS (
    SELECT usage_date, sku_name, usage_unit, billing_origin_product, sum(usage_quantity) AS total_quantity
    FROM usage_log GROUP BY ALL
), priced AS (
    SELECT t.usage_date, t.sku_name, t.usage_unit, arg_max(p.price, p.valid_from) AS list_price
    FROM (SELECT DISTINCT usage_date, sku_name, usage_unit FROM totals) t
    JOIN sku_prices p ON p.sku_name = t.sku_name AND p.usage_unit = t.usage_unit
        AND t.usage_date >= p.valid_from AND (p.valid_to IS NULL OR t.usage_date < p.valid_to)
    GROUP BY ALL
)
SELECT usage_date, sku_name, usage_unit, billing_origin_product, total_quantity, list_price,
       CAST(total_quantity AS DECIMAL(27,6)) * list_price AS list_cost
FROM totals LEFT JOIN priced USING (usage_date, sku_name, usage_unit)
