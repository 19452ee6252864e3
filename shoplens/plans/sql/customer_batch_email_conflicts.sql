-- Batch emails repeated in their batch or already stored (exact text).
WITH rows AS (SELECT DISTINCT ON (batch_id, row_no) * FROM customer_batches),
per_batch AS (
  SELECT batch_id, email, count(*) AS n FROM rows WHERE email IS NOT NULL GROUP BY 1, 2
)
SELECT batch_id, email, CAST(n AS BIGINT) AS rows_in_batch,
       email IN (SELECT email FROM customers WHERE email IS NOT NULL) AS already_stored
FROM per_batch
WHERE n > 1 OR email IN (SELECT email FROM customers WHERE email IS NOT NULL)
