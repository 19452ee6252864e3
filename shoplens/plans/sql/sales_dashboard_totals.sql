-- Orders, customers, units and revenue of both sales channels for every combination of
-- channel, month, customer state and product category.
WITH lines AS (
  SELECT DISTINCT 'shop' AS channel, i.item_id, i.order_id, i.product_id, i.quantity, i.unit_price,
         o.customer_id, o.order_date
  FROM order_items i JOIN shop_orders o USING (order_id)
  UNION ALL
  SELECT DISTINCT 'web', i.item_id, i.order_id, i.product_id, i.quantity, i.unit_price,
         o.customer_id, o.order_date
  FROM web_order_items i JOIN web_orders o USING (order_id)
), sales AS (
  SELECT l.*, strftime(order_date, '%Y-%m') AS month, c.state, p.category
  FROM lines l LEFT JOIN customers c USING (customer_id) LEFT JOIN products p USING (product_id)
  WHERE order_date IS NOT NULL
)
SELECT concat_ws(',', CASE WHEN grouping(channel) = 0 THEN 'channel' END, CASE WHEN grouping(month) = 0 THEN 'month' END,
                 CASE WHEN grouping(state) = 0 THEN 'state' END, CASE WHEN grouping(category) = 0 THEN 'category' END) AS level,
       channel, month, state, category,
       count(DISTINCT (channel, order_id)) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(quantity * unit_price) AS DECIMAL(22,2)) AS revenue
FROM sales
GROUP BY CUBE (channel, month, state, category)
