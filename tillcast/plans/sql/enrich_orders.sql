-- uses: list_cells, tidy_order_summaries
SELECT row_no, order_id, coalesce(elements, []) AS items_id_list, s.top_category, s.top_region, s.top_location
FROM raw_orders LEFT JOIN tidy_order_summaries s USING (row_no) LEFT JOIN list_cells ON cell = raw_orders.items_id_list
WHERE row_no IN (SELECT min(row_no) FROM raw_orders GROUP BY order_id)
