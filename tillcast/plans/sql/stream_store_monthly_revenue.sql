-- uses: monthly_frame
SELECT series AS store_id, period, total_revenue, num_orders, avg_order_value
FROM monthly_frame
WHERE dimension = 'store'
