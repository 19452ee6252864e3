-- Products priced at zero or less; null prices are not reported.
SELECT product_id, product_name, category, brand, unit_price, stock_qty
FROM products WHERE unit_price <= 0
