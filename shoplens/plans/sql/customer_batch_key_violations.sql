-- Reasons a batch customer id cannot become a new key.
WITH rows AS (SELECT DISTINCT ON (batch_id, row_no) * FROM customer_batches),
keyed AS (
  SELECT batch_id, row_no, customer_id,
         CASE WHEN regexp_full_match(trim(customer_id), '[+-]?[0-9]+')
              THEN try_cast(trim(customer_id) AS BIGINT) END AS cid
  FROM rows
),
reps AS (SELECT batch_id, cid FROM keyed WHERE cid IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1)
SELECT batch_id, row_no, customer_id, 'null' AS reason FROM keyed WHERE customer_id IS NULL
UNION ALL
SELECT batch_id, row_no, customer_id, 'malformed' FROM keyed WHERE customer_id IS NOT NULL AND cid IS NULL
UNION ALL
SELECT k.batch_id, k.row_no, k.customer_id, 'repeated_in_batch' FROM keyed k JOIN reps r ON k.batch_id = r.batch_id AND k.cid = r.cid
UNION ALL
SELECT batch_id, row_no, customer_id, 'already_stored' FROM keyed
WHERE cid IN (SELECT customer_id FROM customers)
