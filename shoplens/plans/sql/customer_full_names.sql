-- First name, one space, last name; null when either is null.
SELECT customer_id, first_name || ' ' || last_name AS customer_name FROM customers
