-- Periods in which a scraped product's price stayed the same.
WITH moments AS (
    SELECT sku, scraped_at, min(replace(final_price, ',', '')::DOUBLE) AS price
    FROM catalog_listings
    WHERE regexp_full_match(scraped_at, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
      AND try_cast(scraped_at AS TIMESTAMP) IS NOT NULL
      AND regexp_full_match(final_price, '(\d+|\d{1,3}(,\d{3})+)(\.\d+)?')
    GROUP BY ALL),
compared AS (SELECT *, lag(price) OVER (PARTITION BY sku ORDER BY scraped_at) AS last FROM moments)
SELECT sku, scraped_at AS valid_from, lead(scraped_at) OVER (PARTITION BY sku ORDER BY scraped_at) AS valid_to,
       price, price - last AS price_change
FROM compared WHERE last IS DISTINCT FROM price
