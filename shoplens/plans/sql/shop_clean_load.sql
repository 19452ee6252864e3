-- Rows that a row-by-row load of the shop tables rejects, with the first reason that applies.
WITH c AS (
    SELECT *, CASE WHEN customer_id IS NULL OR first_name IS NULL OR last_name IS NULL OR email IS NULL
                     OR city IS NULL OR state IS NULL OR join_date IS NULL THEN 'missing_value'
                   WHEN greatest(length(first_name), length(last_name), length(city), length(state)) > 50
                     OR length(email) > 100 THEN 'too_long' END AS fault
    FROM customers),
customers_judged AS (
    SELECT customer_id, CASE WHEN fault IS NOT NULL THEN fault
        WHEN customer_id > min(customer_id) FILTER (fault IS NULL) OVER (PARTITION BY email) THEN 'duplicate_email'
        END AS reason FROM c),
products_judged AS (
    SELECT product_id, CASE WHEN length(product_name) > 100 OR length(category) > 50 OR length(brand) > 50
        THEN 'too_long' END AS reason FROM products),
orders_judged AS (
    SELECT order_id, CASE WHEN length(status) > 20 THEN 'too_long'
        WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers_judged WHERE reason IS NULL)
        THEN 'unknown_customer' END AS reason FROM shop_orders),
items_judged AS (
    SELECT item_id, CASE
        WHEN order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM orders_judged WHERE reason IS NULL)
        THEN 'unknown_order'
        WHEN product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products_judged WHERE reason IS NULL)
        THEN 'unknown_product' END AS reason FROM (SELECT DISTINCT * FROM order_items))
SELECT 'customers' AS table_name, customer_id AS row_id, reason FROM customers_judged WHERE reason IS NOT NULL
UNION ALL SELECT 'products', product_id, reason FROM products_judged WHERE reason IS NOT NULL
UNION ALL SELECT 'shop_orders', order_id, reason FROM orders_judged WHERE reason IS NOT NULL
UNION ALL SELECT 'order_items', item_id, reason FROM items_judged WHERE reason IS NOT NULL
