-- One copy of the order summary, read back after writing it twice.
-- requires: order_summary
SELECT * FROM order_summary
