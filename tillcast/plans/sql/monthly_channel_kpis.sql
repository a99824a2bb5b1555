-- uses: clean_orders
SELECT channel, date_trunc('month', order_date)::DATE AS period, count(DISTINCT order_id) AS order_count,
       coalesce(sum(line_amount::DECIMAL(28, 4)), 0)::DOUBLE AS revenue, revenue / greatest(order_count, 1) AS aov
FROM clean_orders
WHERE order_date IS NOT NULL AND channel IS NOT NULL
GROUP BY channel, period
