-- Usage per day, SKU, product and unit dated on or after 2026-12-01, with non-original records counted.
SELECT usage_date, sku_name, billing_origin_product, usage_unit,
       CAST(sum(usage_quantity) AS DECIMAL(28, 6)) AS total_quantity,
       CAST(count(*) FILTER (WHERE record_type <> 'ORIGINAL') AS BIGINT) AS corrections
FROM usage_log
WHERE usage_date >= DATE '2026-12-01'
GROUP BY ALL
