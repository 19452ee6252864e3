-- Five customers with the largest spend over all their orders.
SELECT c.customer_id,
       c.first_name || ' ' || c.last_name AS customer_name,
       CAST(sum(o.total_amount) AS DECIMAL(22,2)) AS total_spending
FROM customers c JOIN shop_orders o ON c.customer_id = o.customer_id
GROUP BY c.customer_id, c.first_name, c.last_name
ORDER BY total_spending DESC NULLS LAST, c.customer_id
LIMIT 5
