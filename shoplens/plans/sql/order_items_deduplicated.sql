-- Order lines with each item id once (copies are identical rows).
SELECT DISTINCT ON (item_id) item_id, order_id, product_id, quantity, unit_price, discount_pct
FROM order_items
