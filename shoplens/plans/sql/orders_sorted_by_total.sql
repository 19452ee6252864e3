-- Every order with its position by total descending (nulls last), then id.
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC NULLS LAST, order_id ASC) AS BIGINT) AS position,
       order_id, customer_id, order_date, status, total_amount
FROM shop_orders
