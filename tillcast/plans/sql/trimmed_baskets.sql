-- The cleaned orders up to the 99th percentile of basket size.
-- uses: clean_orders
SELECT channel, total_items_net, line_amount,
       greatest(1, floor(quantile_cont(total_items_net, 0.99) OVER ()))::BIGINT AS cutoff
FROM clean_orders
QUALIFY total_items_net <= quantile_cont(total_items_net, 0.99) OVER ()
