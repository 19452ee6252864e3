-- Ordering customers, orders and revenue per premium flag (null is its own group).
SELECT c.is_premium, CAST(count(DISTINCT c.customer_id) AS BIGINT) AS customers,
       CAST(count(*) AS BIGINT) AS orders, CAST(sum(o.total_amount) AS DECIMAL(22,2)) AS revenue
FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
GROUP BY c.is_premium
