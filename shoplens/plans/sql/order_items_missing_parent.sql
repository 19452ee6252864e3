-- Distinct lines whose non-null order or product does not exist.
WITH lines AS (SELECT DISTINCT item_id, order_id, product_id FROM order_items),
flagged AS (
  SELECT item_id, order_id, product_id,
         order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders) AS missing_order,
         product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products) AS missing_product
  FROM lines
)
SELECT * FROM flagged WHERE missing_order OR missing_product
