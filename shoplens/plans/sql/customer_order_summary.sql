-- Per customer: orders, spend and first and last order date.
SELECT c.customer_id, CAST(count(o.order_id) AS BIGINT) AS orders,
       CAST(sum(o.total_amount) AS DECIMAL(22,2)) AS total_spent,
       min(o.order_date) AS first_order_date, max(o.order_date) AS last_order_date
FROM customers c LEFT JOIN shop_orders o ON c.customer_id = o.customer_id
GROUP BY c.customer_id
