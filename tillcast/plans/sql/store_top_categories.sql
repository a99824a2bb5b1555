-- uses: clean_order_items
SELECT store_id, category, count(*) AS units,
       (row_number() OVER (PARTITION BY store_id ORDER BY units DESC, category))::INT AS units_rank
FROM clean_order_items
WHERE category IS NOT NULL
GROUP BY store_id, category
QUALIFY units_rank <= 10
