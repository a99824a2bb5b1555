SELECT min(row_no) AS row_no, item_id, order_id, order_date, customer_phone, sku, category, subcategory,
       channel, store_id, region, CASE WHEN isfinite(line_amount) THEN line_amount END AS line_amount, count(*) AS copies
FROM raw_order_items
GROUP BY ALL
