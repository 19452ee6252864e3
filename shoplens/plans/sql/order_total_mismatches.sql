-- Orders whose stored total differs from the sum of their distinct lines.
WITH lines AS (
  SELECT DISTINCT ON (item_id) item_id, order_id, quantity, unit_price FROM order_items
), per_order AS (
  SELECT order_id,
         CASE WHEN count(*) FILTER (WHERE quantity IS NULL OR unit_price IS NULL) = 0
              THEN CAST(sum(quantity * unit_price) AS DECIMAL(22,2)) END AS line_sum
  FROM lines WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT o.order_id, o.total_amount, p.line_sum,
       CAST(o.total_amount - p.line_sum AS DECIMAL(22,2)) AS difference
FROM shop_orders o JOIN per_order p ON o.order_id = p.order_id
WHERE o.total_amount IS DISTINCT FROM p.line_sum
