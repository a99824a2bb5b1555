WITH keyed AS (
    SELECT 'raw_orders' AS table_name, count(*) AS copies FROM raw_orders GROUP BY order_id
    UNION ALL
    SELECT 'raw_order_items', count(*) FROM raw_order_items GROUP BY item_id, order_id, order_date, customer_phone, sku
    UNION ALL
    SELECT 'raw_customers', count(*) FROM raw_customers GROUP BY customer_id
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS rows_before, count(copies) AS rows_after,
       rows_before - rows_after AS rows_dropped, count(*) FILTER (copies > 1) AS repeated_keys,
       coalesce(max(copies), 0) AS most_copies
FROM (VALUES ('raw_orders'), ('raw_order_items'), ('raw_customers')) names(table_name) LEFT JOIN keyed USING (table_name)
GROUP BY table_name
