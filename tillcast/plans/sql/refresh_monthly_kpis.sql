-- uses: merge_order_delivery
SELECT store_id, date_trunc('month', order_date)::DATE AS period, count(order_id) AS order_count,
       coalesce(sum(line_amount::DECIMAL(28, 4)), 0)::DOUBLE AS revenue,
       CASE WHEN bool_and(origin = 'delivered') THEN 'inserted'
            WHEN bool_and(origin = 'stored') THEN 'unchanged'
            ELSE 'updated' END AS row_state
FROM merge_order_delivery
WHERE store_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY ALL
