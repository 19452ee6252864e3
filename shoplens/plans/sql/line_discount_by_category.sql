-- Lines, discounted lines and mean discount (rounded once on hundredths) per category.
WITH lines AS (SELECT DISTINCT ON (item_id) * FROM order_items),
grouped AS (
  SELECT p.category, count(*) AS lines,
         count(*) FILTER (WHERE l.discount_pct > 0) AS d,
         CAST(sum(l.discount_pct) FILTER (WHERE l.discount_pct > 0) * 100 AS HUGEINT) AS s
  FROM lines l JOIN products p ON l.product_id = p.product_id
  GROUP BY p.category
)
SELECT category, CAST(lines AS BIGINT) AS lines, CAST(d AS BIGINT) AS discounted_lines,
       CAST(CAST(sign(s) * ((2 * abs(s) + d) // (2 * d)) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2)) AS avg_discount_pct
FROM grouped
