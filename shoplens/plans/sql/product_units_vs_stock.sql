-- Units sold per product (lines once) against stock.
WITH lines AS (SELECT DISTINCT ON (item_id) * FROM order_items),
units AS (SELECT product_id, sum(quantity) AS u FROM lines WHERE product_id IS NOT NULL GROUP BY 1)
SELECT p.product_id, p.product_name, p.stock_qty,
       CAST(coalesce(u.u, 0) AS BIGINT) AS units_sold,
       coalesce(u.u, 0) > p.stock_qty AS sold_exceeds_stock
FROM products p LEFT JOIN units u ON p.product_id = u.product_id
