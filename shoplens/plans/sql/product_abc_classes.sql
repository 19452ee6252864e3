-- Products ranked by revenue, with the share held so far and the class.
WITH lines AS (SELECT DISTINCT ON (item_id) * FROM order_items),
sold AS (
    SELECT product_id, sum(quantity * lines.unit_price) AS revenue
    FROM lines JOIN products USING (product_id)
    GROUP BY ALL HAVING sum(quantity * lines.unit_price) > 0),
ranked AS (
    SELECT *, row_number() OVER w AS revenue_rank, sum(revenue) OVER w AS upto, sum(revenue) OVER () AS total
    FROM sold WINDOW w AS (ORDER BY revenue DESC, product_id))
SELECT product_id, revenue, revenue_rank, upto::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN (upto - revenue) * 100 < total * 80 THEN 'A'
            WHEN (upto - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
