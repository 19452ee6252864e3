-- yyyy-MM label of each order's date.
SELECT order_id, strftime(order_date, '%Y-%m') AS month FROM shop_orders
