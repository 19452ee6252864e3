-- Orders with a matching customer and the customer's names.
SELECT o.order_id, o.order_date, c.first_name, c.last_name, o.total_amount
FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
