-- Exact sum of stored totals over delivered orders.
SELECT CAST(sum(total_amount) AS DECIMAL(22,2)) AS delivered_revenue
FROM shop_orders
WHERE status = 'Delivered'
