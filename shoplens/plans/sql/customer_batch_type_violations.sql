-- Non-null batch values that break the declared customer types or lengths.
WITH rows AS (SELECT DISTINCT ON (batch_id, row_no) * FROM customer_batches)
SELECT batch_id, row_no, column_name, value FROM (
  SELECT batch_id, row_no, 'customer_id' AS column_name, customer_id AS value,
         NOT (regexp_full_match(trim(customer_id), '[+-]?[0-9]+') AND try_cast(trim(customer_id) AS BIGINT) IS NOT NULL) AS bad
  FROM rows WHERE customer_id IS NOT NULL
  UNION ALL SELECT batch_id, row_no, 'first_name', first_name, length(first_name) > 50 FROM rows WHERE first_name IS NOT NULL
  UNION ALL SELECT batch_id, row_no, 'last_name', last_name, length(last_name) > 50 FROM rows WHERE last_name IS NOT NULL
  UNION ALL SELECT batch_id, row_no, 'email', email, length(email) > 100 FROM rows WHERE email IS NOT NULL
  UNION ALL SELECT batch_id, row_no, 'city', city, length(city) > 50 FROM rows WHERE city IS NOT NULL
  UNION ALL SELECT batch_id, row_no, 'state', state, length(state) > 50 FROM rows WHERE state IS NOT NULL
  UNION ALL SELECT batch_id, row_no, 'join_date', join_date,
         NOT (regexp_full_match(join_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND try_strptime(join_date, '%Y-%m-%d') IS NOT NULL)
  FROM rows WHERE join_date IS NOT NULL
  UNION ALL SELECT batch_id, row_no, 'is_premium', is_premium,
         lower(trim(is_premium)) NOT IN ('true', 'false', '1', '0')
  FROM rows WHERE is_premium IS NOT NULL
) WHERE bad
