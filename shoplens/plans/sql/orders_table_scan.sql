-- Every row and column of the orders table.
SELECT order_id, customer_id, order_date, status, total_amount FROM shop_orders
