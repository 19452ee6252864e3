-- Electronics products priced above 2000.
SELECT product_name, category, unit_price
FROM products WHERE category = 'Electronics' AND unit_price > 2000
