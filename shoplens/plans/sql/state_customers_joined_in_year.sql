-- Northmere customers who joined in 2024.
SELECT first_name, last_name, state, join_date
FROM customers
WHERE state = 'Northmere' AND join_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
