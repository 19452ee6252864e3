-- Highest and lowest price per exact category.
SELECT category, max(unit_price) AS highest_price, min(unit_price) AS lowest_price
FROM products
GROUP BY category
