-- is_premium per batch row: false when the batch omits the column, else the sent flag.
WITH rows AS (SELECT DISTINCT ON (batch_id, row_no) * FROM customer_batches)
SELECT batch_id, row_no,
       CASE WHEN NOT list_contains(given_columns, 'is_premium') THEN false
            WHEN lower(trim(is_premium)) IN ('true', '1') THEN true
            WHEN lower(trim(is_premium)) IN ('false', '0') THEN false
       END AS is_premium
FROM rows
