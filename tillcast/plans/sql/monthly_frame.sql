-- uses: series_orders
SELECT dimension, series, date_trunc('month', order_date)::DATE AS period,
       coalesce(sum(line_amount::DECIMAL(28, 4)), 0)::DOUBLE AS total_revenue,
       count(order_id) AS num_orders,
       total_revenue / nullif(count(line_amount), 0) AS avg_order_value,
       (row_number() OVER (PARTITION BY dimension, series ORDER BY period) - 1)::INT AS t,
       round(sin(2 * pi() * month(period) / 12), 12) + 0 AS month_sin,
       round(cos(2 * pi() * month(period) / 12), 12) + 0 AS month_cos,
       row_number() OVER (PARTITION BY dimension, series ORDER BY period DESC) <= 6 AS is_holdout
FROM series_orders
WHERE order_date IS NOT NULL
GROUP BY dimension, series, period
