-- uses: delivery_fields, date_cells, count_cells
SELECT row_no, file_name, rejected, order_id, d.moment AS order_date, customer_phone,
       TRY_CAST(regexp_extract(
           regexp_replace(line_amount, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)$'
       ) AS DOUBLE) AS line_amount,
       n.number AS total_items_net, channel, store_id, region, items_id_list
FROM delivery_fields f
LEFT JOIN date_cells d ON d.cell = f.order_date
LEFT JOIN count_cells n ON n.cell = f.total_items_net
