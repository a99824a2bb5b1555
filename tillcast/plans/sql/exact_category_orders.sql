-- The exact counts behind the estimate of orders per category and month.
-- uses: date_cells
SELECT dimension, series, period, count(*) AS line_count, count(DISTINCT order_id) AS orders
FROM (
    SELECT unnest(['total', 'category']) AS dimension, unnest(['ALL', category]) AS series,
           date_trunc('month', moment)::DATE AS period, order_id
    FROM raw_order_items JOIN date_cells ON cell = order_date
)
WHERE series IS NOT NULL AND period IS NOT NULL AND order_id IS NOT NULL
GROUP BY ALL
