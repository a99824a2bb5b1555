-- Every exported and every accepted delivered order row, typed and labelled.
-- uses: ingest_order_csv, delivery_fields, date_cells, count_cells, list_cells
WITH written AS (
    SELECT 'stored' AS origin, row_no, order_id, order_date, line_amount, total_items_net, channel, store_id, region
    FROM raw_orders
    UNION ALL
    SELECT 'delivered', row_no, f.order_id, f.order_date, t.line_amount, f.total_items_net, f.channel, f.store_id, f.region
    FROM delivery_fields f JOIN ingest_order_csv t USING (row_no)
    WHERE NOT f.rejected
)
SELECT origin, row_no, order_id, d.moment AS order_date,
       CASE WHEN isfinite(line_amount) THEN line_amount END AS line_amount,
       n.number AS total_items_net, c.label AS channel, s.label AS store_id,
       CASE r.label
           WHEN 'מרכז' THEN 'Central'
           WHEN 'ירושלים' THEN 'Jerusalem'
           WHEN 'דרום' THEN 'South'
           WHEN 'חיפה' THEN 'Haifa'
           ELSE r.label
       END AS region,
       c.names_online AS is_online
FROM written o
LEFT JOIN date_cells d ON d.cell = o.order_date
LEFT JOIN count_cells n ON n.cell = o.total_items_net
LEFT JOIN list_cells c ON c.cell = coalesce(o.channel, 'Unknown')
LEFT JOIN list_cells s ON s.cell = CASE WHEN c.names_online THEN 'Online' ELSE o.store_id END
LEFT JOIN list_cells r ON r.cell = CASE WHEN c.names_online OR o.region IS NULL THEN 'Online' ELSE o.region END
