-- Checked load of the four stored tables into an empty shop database, parents
-- first; a rejected parent stays empty, so its children's references fail.
WITH c AS (
  SELECT count(*) OVER (PARTITION BY customer_id) AS kn,
         CASE WHEN email IS NULL THEN 0 ELSE count(*) OVER (PARTITION BY email) END AS en, *
  FROM customers
), cbad AS (
  SELECT count(*) AS offered,
         count(*) FILTER (WHERE customer_id IS NULL OR kn > 1 OR en > 1
           OR first_name IS NULL OR last_name IS NULL OR email IS NULL OR city IS NULL
           OR state IS NULL OR join_date IS NULL
           OR length(first_name) > 50 OR length(last_name) > 50 OR length(email) > 100
           OR length(city) > 50 OR length(state) > 50) AS bad
  FROM c
), p AS (
  SELECT count(*) OVER (PARTITION BY product_id) AS kn, * FROM products
), pbad AS (
  SELECT count(*) AS offered,
         count(*) FILTER (WHERE product_id IS NULL OR kn > 1
           OR (stock_qty IS NOT NULL AND try_cast(stock_qty AS INTEGER) IS NULL)
           OR length(product_name) > 100 OR length(category) > 50 OR length(brand) > 50) AS bad
  FROM p
), stored_customers AS (
  SELECT customer_id FROM customers WHERE (SELECT bad FROM cbad) = 0
), stored_products AS (
  SELECT product_id FROM products WHERE (SELECT bad FROM pbad) = 0
), o AS (
  SELECT count(*) OVER (PARTITION BY order_id) AS kn, * FROM shop_orders
), obad AS (
  SELECT count(*) AS offered,
         count(*) FILTER (WHERE order_id IS NULL OR kn > 1
           OR length(status) > 20
           OR (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM stored_customers))) AS bad
  FROM o
), stored_orders AS (
  SELECT order_id FROM shop_orders WHERE (SELECT bad FROM obad) = 0
), i AS (
  SELECT count(*) OVER (PARTITION BY item_id) AS kn, * FROM order_items
), ibad AS (
  SELECT count(*) AS offered,
         count(*) FILTER (WHERE item_id IS NULL OR kn > 1
           OR (order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM stored_orders))
           OR (product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM stored_products))) AS bad
  FROM i
)
SELECT 'customers' AS table_name, CAST(offered AS BIGINT) AS rows_offered, CAST(bad AS BIGINT) AS bad_rows, bad = 0 AS accepted FROM cbad
UNION ALL SELECT 'products', offered, bad, bad = 0 FROM pbad
UNION ALL SELECT 'orders', offered, bad, bad = 0 FROM obad
UNION ALL SELECT 'order_items', offered, bad, bad = 0 FROM ibad
