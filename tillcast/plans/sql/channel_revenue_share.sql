-- uses: clean_orders
SELECT channel, exact::DOUBLE AS revenue,
       round_even(revenue / nullif((sum(exact) OVER ())::DOUBLE, 0) * 100 * 10, 0) / 10 AS share_pct,
       (row_number() OVER (ORDER BY exact DESC, channel))::INT AS revenue_rank
FROM (
    SELECT channel, coalesce(sum(line_amount::DECIMAL(28, 4)), 0) AS exact
    FROM clean_orders WHERE channel IS NOT NULL GROUP BY channel
)
