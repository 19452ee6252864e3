-- Mean order total per month, rounded once on whole cents.
SELECT month, CAST(n AS BIGINT) AS orders,
       CAST(CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2)) AS avg_order_value
FROM (SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS n,
             CAST(sum(total_amount) * 100 AS HUGEINT) AS s
      FROM shop_orders WHERE order_date IS NOT NULL AND total_amount IS NOT NULL GROUP BY 1)
