-- Orders dated 2024-08-10..2024-08-25 whose status is set and not 'Cancelled'.
SELECT order_id, customer_id, order_date, status, total_amount
FROM shop_orders
WHERE order_date BETWEEN DATE '2024-08-10' AND DATE '2024-08-25' AND status <> 'Cancelled'
