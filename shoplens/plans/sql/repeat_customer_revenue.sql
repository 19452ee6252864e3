-- One-time against repeat customers over orders with a customer id.
WITH per_customer AS (
  SELECT customer_id, count(*) AS orders, sum(total_amount) AS spend
  FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
), grouped AS (
  SELECT CASE WHEN orders >= 2 THEN 'repeat' ELSE 'one_time' END AS customer_type,
         count(*) AS customers, sum(orders) AS orders, sum(spend) AS revenue,
         CAST(sum(spend) * 100 AS HUGEINT) AS s
  FROM per_customer GROUP BY 1
)
SELECT customer_type, CAST(customers AS BIGINT) AS customers, CAST(orders AS BIGINT) AS orders,
       CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(CAST(sign(s) * ((2 * abs(s) + customers) // (2 * customers)) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2)) AS revenue_per_customer
FROM grouped
