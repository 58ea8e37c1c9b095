-- Daily usage per product summed across SKUs.
-- requires: consumption
SELECT usage_date, billing_origin_product, CAST(sum(total_dbus) AS DECIMAL(38, 6)) AS total_dbus FROM consumption GROUP BY ALL
