SELECT sku, category, count(*) AS votes,
       (sum(count(*)) OVER (PARTITION BY sku))::BIGINT AS known_rows,
       count(*) OVER (PARTITION BY sku) AS label_count
FROM raw_order_items
WHERE sku IS NOT NULL AND category IS NOT NULL
GROUP BY sku, category
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY count(*) DESC, category) = 1
