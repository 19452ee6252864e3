-- Number of orders whose status is exactly 'Delivered'.
SELECT CAST(count(*) AS BIGINT) AS delivered_orders
FROM shop_orders
WHERE status = 'Delivered'
