-- Every month beside the quartiles and fences of its series, in ten-thousandths.
-- uses: monthly_frame
SELECT dimension, series, period, total_revenue, round(total_revenue * 10000) AS ticks,
       quantile_cont(ticks, 0.25) OVER box AS t1, quantile_cont(ticks, 0.75) OVER box AS t3,
       t1 - 1.5 * (t3 - t1) AS low, t3 + 1.5 * (t3 - t1) AS high
FROM monthly_frame
WHERE dimension <> 'total'
WINDOW box AS (PARTITION BY dimension, series)
