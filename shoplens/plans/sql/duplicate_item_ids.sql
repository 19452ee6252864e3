-- Line ids stored more than once, plus the null id if any line lacks one.
SELECT item_id, CAST(count(*) AS BIGINT) AS row_count
FROM order_items GROUP BY item_id HAVING count(*) > 1 OR item_id IS NULL
