-- Mean price per exact category, rounded once, halves away from zero
-- (computed on whole cents so no floating point is involved).
SELECT category,
       CAST(CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2)) AS avg_price
FROM (SELECT category, CAST(sum(unit_price) * 100 AS HUGEINT) AS s, count(unit_price) AS n
      FROM products GROUP BY category)
