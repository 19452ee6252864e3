-- Customers per join month; null join dates form one row.
SELECT strftime(join_date, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS new_customers
FROM customers GROUP BY 1
