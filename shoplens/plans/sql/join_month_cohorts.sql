-- Active customers per join-month cohort and order month.
WITH cohort AS (
  SELECT customer_id, strftime(join_date, '%Y-%m') AS cohort_month
  FROM customers WHERE join_date IS NOT NULL
), sizes AS (
  SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY 1
)
SELECT c.cohort_month, strftime(o.order_date, '%Y-%m') AS order_month,
       CAST(any_value(s.cohort_size) AS BIGINT) AS cohort_size,
       CAST(count(DISTINCT c.customer_id) AS BIGINT) AS active_customers
FROM cohort c JOIN shop_orders o ON o.customer_id = c.customer_id
JOIN sizes s ON s.cohort_month = c.cohort_month
WHERE o.order_date IS NOT NULL
GROUP BY 1, 2
