-- The six validation counts.
SELECT 'customer_count' AS check_name, CAST(count(*) AS BIGINT) AS value FROM customers
UNION ALL
SELECT 'duplicate_emails', count(*) FROM (SELECT email FROM customers GROUP BY email HAVING count(*) > 1)
UNION ALL
SELECT 'product_count', count(*) FROM products
UNION ALL
SELECT 'nonpositive_prices', count(*) FROM products WHERE unit_price <= 0
UNION ALL
SELECT 'orphan_orders', count(*) FROM shop_orders o
  WHERE o.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
UNION ALL
SELECT 'delivered_orders', count(*) FROM shop_orders WHERE status = 'Delivered'
