-- Units and gross line revenue per order month and product category.
WITH lines AS (SELECT DISTINCT ON (item_id) * FROM order_items)
SELECT strftime(o.order_date, '%Y-%m') AS month, p.category,
       CAST(sum(l.quantity) AS BIGINT) AS units,
       CAST(sum(l.quantity * l.unit_price) AS DECIMAL(22,2)) AS gross_revenue
FROM lines l
JOIN shop_orders o ON l.order_id = o.order_id
JOIN products p ON l.product_id = p.product_id
WHERE o.order_date IS NOT NULL
GROUP BY 1, 2
