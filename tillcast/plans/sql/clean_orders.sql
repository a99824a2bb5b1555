-- uses: normalised_orders
SELECT row_no, o.order_id, o.order_date, customer_phone, o.line_amount, o.total_items_net,
       o.channel, o.store_id, o.region, coalesce(gender, 'Unknown') AS gender, o.is_online,
       strftime(o.order_date, '%Y-%m') AS year_month,
       month(o.order_date)::INT AS month,
       quarter(o.order_date)::INT AS quarter,
       round_even(o.line_amount / nullif(o.total_items_net, 0) * 100, 0) / 100 AS avg_amount_per_item
FROM normalised_orders o JOIN raw_orders USING (row_no)
WHERE origin = 'stored' AND row_no IN (SELECT min(row_no) FROM raw_orders GROUP BY order_id)
