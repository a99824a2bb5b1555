-- uses: clean_orders
WITH shares AS (
    SELECT category, date_trunc('month', o.order_date)::DATE AS period,
           o.line_amount / count(*) OVER (PARTITION BY order_id) AS share
    FROM raw_order_items i JOIN clean_orders o USING (order_id)
    WHERE i.row_no IN (SELECT min(row_no) FROM raw_order_items GROUP BY item_id, order_id, order_date, customer_phone, sku)
      AND category IS NOT NULL AND o.order_date IS NOT NULL AND o.line_amount IS NOT NULL
)
SELECT category, period, CASE WHEN abs(fsum(share)) > 1e-6 THEN fsum(share) ELSE 0 END AS revenue, count(*) AS line_count
FROM shares
GROUP BY ALL
