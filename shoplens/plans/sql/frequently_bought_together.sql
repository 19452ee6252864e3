-- Product pairs held together by at least 2 and 0.02% of all baskets.
WITH b AS (
  SELECT DISTINCT order_id, product_id FROM order_items
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL
), n AS (SELECT count(DISTINCT order_id) AS n FROM b),
p AS (
  SELECT x.product_id AS a, y.product_id AS b, count(*) AS c
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
  GROUP BY 1, 2
)
SELECT a AS product_a, b AS product_b, CAST(c AS BIGINT) AS orders_together,
       CAST(c AS DOUBLE) / n AS support
FROM p, n
WHERE c >= 2 AND c >= 0.0002 * n
