-- Lineage edges dated on or after 2026-12-01 with either end LIKE 'prod_sales.%', uncapped.
SELECT source_table_full_name, target_table_full_name, source_table_catalog,
       source_table_schema, target_table_catalog, target_table_schema, entity_type, event_time
FROM lineage_log
WHERE event_date >= DATE '2026-12-01'
  AND (source_table_full_name LIKE 'prod_sales.%' OR target_table_full_name LIKE 'prod_sales.%')
