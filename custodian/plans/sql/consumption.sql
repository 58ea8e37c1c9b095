-- Usage per day, SKU and product dated on or after 2026-12-01, every record type summed.
SELECT usage_date, sku_name, billing_origin_product,
       CAST(sum(usage_quantity) AS DECIMAL(28, 6)) AS total_dbus
FROM usage_log
WHERE usage_date >= DATE '2026-12-01'
GROUP BY ALL
ORDER BY usage_date DESC
