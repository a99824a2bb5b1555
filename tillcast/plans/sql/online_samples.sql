-- The two samples that the channel tests compare.
-- uses: clean_orders
SELECT lower(channel) = 'online' AS online, coalesce(line_amount, 0) AS amount
FROM clean_orders
WHERE order_id IS NOT NULL AND channel IS NOT NULL
