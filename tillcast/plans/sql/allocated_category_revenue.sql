-- uses: clean_order_items, clean_orders
WITH shares AS (
    SELECT category, o.line_amount / count(*) OVER (PARTITION BY order_id) AS share
    FROM clean_order_items LEFT JOIN clean_orders o USING (order_id)
    WHERE category IS NOT NULL
)
SELECT category, CASE WHEN abs(fsum(share)) > 1e-6 THEN fsum(share) ELSE 0 END AS revenue,
       (row_number() OVER (ORDER BY round(revenue, 6) DESC, category))::INT AS revenue_rank
FROM shares
GROUP BY category
