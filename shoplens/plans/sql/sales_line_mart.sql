-- Every order line once with its order, customer and product details.
SELECT DISTINCT ON (item_id) item_id, i.order_id, i.product_id, o.customer_id, order_date,
       strftime(order_date, '%Y-%m') AS month, status, state, product_name, category, quantity,
       i.unit_price, discount_pct, quantity * i.unit_price AS gross_amount,
       quantity * i.unit_price * (100 - coalesce(discount_pct, 0)) * 0.01 AS net_amount
FROM order_items i LEFT JOIN shop_orders o ON i.order_id = o.order_id
LEFT JOIN customers c ON o.customer_id = c.customer_id
LEFT JOIN products p ON i.product_id = p.product_id
