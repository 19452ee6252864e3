-- Every customer with each order; customers without orders once.
SELECT c.customer_id, c.first_name, c.last_name, o.order_id, o.status
FROM customers c LEFT JOIN shop_orders o ON c.customer_id = o.customer_id
