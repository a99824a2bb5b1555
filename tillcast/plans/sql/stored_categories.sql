-- The category of every cleaned line and enriched order.
-- uses: clean_order_items, enrich_orders
SELECT 'items' AS table_name, row_no, category FROM clean_order_items
UNION ALL
SELECT 'orders', row_no, top_category FROM enrich_orders
