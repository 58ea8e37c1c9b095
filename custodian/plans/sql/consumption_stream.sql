-- Usage per day, SKU and product over every record type and date.
SELECT usage_date, sku_name, billing_origin_product,
       CAST(sum(usage_quantity) AS DECIMAL(28, 6)) AS total_quantity
FROM usage_log GROUP BY ALL
