-- Batch rows with a null in a required customer column.
WITH rows AS (SELECT DISTINCT ON (batch_id, row_no) * FROM customer_batches)
SELECT batch_id, row_no, column_name FROM (
  SELECT batch_id, row_no, 'customer_id' AS column_name, customer_id IS NULL AS miss FROM rows
  UNION ALL SELECT batch_id, row_no, 'first_name', first_name IS NULL FROM rows
  UNION ALL SELECT batch_id, row_no, 'last_name', last_name IS NULL FROM rows
  UNION ALL SELECT batch_id, row_no, 'email', email IS NULL FROM rows
  UNION ALL SELECT batch_id, row_no, 'city', city IS NULL FROM rows
  UNION ALL SELECT batch_id, row_no, 'state', state IS NULL FROM rows
  UNION ALL SELECT batch_id, row_no, 'join_date', join_date IS NULL FROM rows
) WHERE miss
