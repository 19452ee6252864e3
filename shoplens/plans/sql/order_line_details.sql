-- Lines of existing orders and products, with the product name and the line's price.
SELECT o.order_id, p.product_name, i.quantity, i.unit_price, i.discount_pct
FROM shop_orders o
JOIN order_items i ON o.order_id = i.order_id
JOIN products p ON i.product_id = p.product_id
