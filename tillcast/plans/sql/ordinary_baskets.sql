-- The cleaned orders with a channel, an amount and at most 20 items.
-- uses: clean_orders
SELECT channel, total_items_net::DOUBLE AS x, line_amount AS y
FROM clean_orders
WHERE channel IS NOT NULL AND line_amount IS NOT NULL AND total_items_net <= 20
