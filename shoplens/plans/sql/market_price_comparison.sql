-- Products beside the current scraped prices of the same title and brand.
WITH moments AS (
    SELECT sku, title, brand, scraped_at, replace(final_price, ',', '')::DOUBLE AS price
    FROM catalog_listings
    WHERE regexp_full_match(scraped_at, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
      AND try_cast(scraped_at AS TIMESTAMP) IS NOT NULL
      AND regexp_full_match(final_price, '(\d+|\d{1,3}(,\d{3})+)(\.\d+)?')),
newest AS (
    SELECT *, trim(regexp_replace(lower(title), '\s+', ' ', 'g')) AS t, trim(regexp_replace(lower(brand), '\s+', ' ', 'g')) AS b
    FROM moments WHERE title NOT IN ('', 'NA', 'N/A', 'null', 'nan', 'None', 'NaN', 'n/a', '#N/A', 'NULL')
      AND brand NOT IN ('', 'NA', 'N/A', 'null', 'nan', 'None', 'NaN', 'n/a', '#N/A', 'NULL')
      AND (sku, scraped_at) IN (SELECT (sku, max(scraped_at)) FROM moments GROUP BY sku))
SELECT product_id, product_name, unit_price, count(DISTINCT sku) AS market_skus, min(price) AS lowest_price,
       max(price) AS highest_price, min(price) < unit_price::DOUBLE AS market_is_cheaper
FROM products JOIN newest ON t = trim(regexp_replace(lower(product_name), '\s+', ' ', 'g'))
                         AND b = trim(regexp_replace(lower(products.brand), '\s+', ' ', 'g'))
GROUP BY product_id, product_name, unit_price
