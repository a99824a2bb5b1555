-- uses: clean_order_items
SELECT item_id, arg_max(category, row_no) AS category, max(row_no) AS source_row_no
FROM clean_order_items
WHERE item_id IS NOT NULL AND category IS NOT NULL
GROUP BY item_id
