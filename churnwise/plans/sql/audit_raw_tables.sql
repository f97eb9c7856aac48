WITH o AS (SELECT DISTINCT * FROM shop_orders),
l AS (SELECT DISTINCT * FROM order_lines),
p AS (SELECT DISTINCT * FROM order_payments)
SELECT 'shop_orders' AS table_name, 'repeated' AS check_name, (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM o) AS faulty_rows
UNION ALL SELECT 'order_lines', 'repeated', (SELECT count(*) FROM order_lines) - (SELECT count(*) FROM l)
UNION ALL SELECT 'order_payments', 'repeated', (SELECT count(*) FROM order_payments) - (SELECT count(*) FROM p)
UNION ALL SELECT 'shop_orders', 'unreadable_time', count(*) FROM o
  WHERE order_purchase_timestamp IS NOT NULL AND NOT coalesce(
    regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
    AND try_cast(order_purchase_timestamp AS TIMESTAMP) IS NOT NULL, FALSE)
UNION ALL SELECT 'shop_orders', 'no_buyer', count(*) FROM o WHERE NOT EXISTS (SELECT 1 FROM buyers b WHERE b.customer_id = o.customer_id)
UNION ALL SELECT 'shop_orders', 'no_lines', count(*) FROM o WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.order_id = o.order_id)
UNION ALL SELECT 'shop_orders', 'no_payments', count(*) FROM o WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.order_id = o.order_id)
UNION ALL SELECT 'buyers', 'no_order', count(*) FROM (SELECT DISTINCT * FROM buyers) b WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.customer_id = b.customer_id)
UNION ALL SELECT 'order_lines', 'no_order', count(*) FROM l WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.order_id = l.order_id)
UNION ALL SELECT 'order_payments', 'no_order', count(*) FROM p WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.order_id = p.order_id)
UNION ALL SELECT 'order_lines', 'unknown_product', count(*) FROM l
  WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_catalog c WHERE c.product_id = l.product_id)
