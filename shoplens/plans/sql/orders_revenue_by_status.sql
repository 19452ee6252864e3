-- Orders and revenue per exact status.
SELECT status, CAST(count(*) AS BIGINT) AS total_orders,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue
FROM shop_orders
GROUP BY status
ORDER BY revenue DESC NULLS LAST, status ASC NULLS FIRST
