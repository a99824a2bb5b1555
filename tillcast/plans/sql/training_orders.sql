-- The orders with an amount that are dated before the company's held-out months.
-- uses: clean_orders
WITH held_out AS (
    SELECT DISTINCT date_trunc('month', order_date) AS period
    FROM clean_orders
    WHERE order_date IS NOT NULL
    ORDER BY period DESC
    LIMIT 6
)
SELECT row_no FROM clean_orders WHERE line_amount IS NOT NULL AND order_date < (SELECT min(period) FROM held_out)
