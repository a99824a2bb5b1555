-- uses: clean_orders
SELECT row_no, order_id, order_date, line_amount, total_items_net, channel, store_id, region, is_online
FROM clean_orders
