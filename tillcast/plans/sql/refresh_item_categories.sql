-- Cleaning all lines afresh, beside cleaning the earlier ones alone.
-- uses: stored_categories, earlier_order_items
WITH at_first AS (
    WITH raw_order_items AS (SELECT * FROM earlier_order_items)
    SELECT table_name, row_no, category AS previous FROM ({{stored_categories}})
)
SELECT table_name, row_no,
       CASE WHEN at_first.row_no IS NULL THEN 'inserted'
            WHEN previous IS DISTINCT FROM category THEN 'updated'
            ELSE 'unchanged'
       END AS row_state,
       previous, category
FROM stored_categories LEFT JOIN at_first USING (table_name, row_no)
