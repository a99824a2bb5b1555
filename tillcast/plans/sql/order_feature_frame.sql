-- uses: clean_orders, basket_features, order_time_parts, frequency_encode_orders
SELECT row_no, o.order_date, o.line_amount, b.* EXCLUDE row_no,
       coalesce(month, 0)::DOUBLE AS month, coalesce(quarter, 0)::DOUBLE AS quarter,
       coalesce(dow, 0)::DOUBLE AS dow, is_wend::DOUBLE AS is_wend, o.is_online::DOUBLE AS is_online,
       coalesce(coupon_used, false)::DOUBLE AS coupon_used, coalesce(is_return_order, false)::DOUBLE AS is_return_order,
       f.* EXCLUDE row_no
FROM clean_orders o
JOIN raw_orders USING (row_no)
JOIN basket_features b USING (row_no)
JOIN order_time_parts USING (row_no)
JOIN frequency_encode_orders f USING (row_no)
