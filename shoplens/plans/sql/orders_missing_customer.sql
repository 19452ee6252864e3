-- Orders whose non-null customer id matches no customer.
SELECT o.order_id, o.customer_id, o.order_date, o.status, o.total_amount
FROM shop_orders o
WHERE o.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
