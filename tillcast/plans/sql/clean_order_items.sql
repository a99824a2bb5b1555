-- uses: category_fill_steps, date_cells
SELECT row_no, item_id, order_id, d.moment AS order_date, customer_phone, sku, after_text AS category, subcategory, channel,
       CASE WHEN lower(channel) = 'online' THEN 'Online' ELSE coalesce(store_id, 'Unknown') END AS store_id,
       CASE WHEN lower(channel) = 'online' THEN 'Online' ELSE CASE region
           WHEN 'מרכז' THEN 'Central'
           WHEN 'ירושלים' THEN 'Jerusalem'
           WHEN 'דרום' THEN 'South'
           WHEN 'חיפה' THEN 'Haifa'
           ELSE region
       END END AS region,
       CASE WHEN isfinite(line_amount) THEN line_amount END AS line_amount
FROM raw_order_items i JOIN category_fill_steps USING (row_no) LEFT JOIN date_cells d ON d.cell = i.order_date
WHERE row_no IN (SELECT min(row_no) FROM raw_order_items GROUP BY item_id, order_id, order_date, customer_phone, sku)
