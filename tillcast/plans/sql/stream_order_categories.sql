-- uses: listed_categories, tidy_order_summaries
SELECT row_no, order_id, listed_items, matched_items, s.top_category
FROM listed_categories JOIN raw_orders USING (row_no) LEFT JOIN tidy_order_summaries s USING (row_no)
