-- Spellings of state that differ only in case or spacing, per normalized form.
WITH per_value AS (
  SELECT state AS variant, count(*) AS n FROM customers WHERE state IS NOT NULL GROUP BY 1
), keyed AS (
  SELECT lower(trim(regexp_replace(variant, '\s+', ' ', 'g'))) AS normalized, variant, n FROM per_value
), ranked AS (
  SELECT *, count(*) OVER (PARTITION BY normalized) AS k,
         row_number() OVER (PARTITION BY normalized ORDER BY n DESC, variant) AS r
  FROM keyed
)
SELECT normalized, variant, CAST(n AS BIGINT) AS rows, r = 1 AS is_most_common
FROM ranked WHERE k >= 2
