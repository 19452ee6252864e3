-- Email values (exact text; nulls as one value) held by more than one customer.
SELECT email, CAST(count(*) AS BIGINT) AS email_count
FROM customers GROUP BY email HAVING count(*) > 1
