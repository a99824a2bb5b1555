-- The line of monthly revenue on orders, without its p-value.
-- uses: monthly_frame
SELECT dimension, series, count(*)::INT AS n_months,
       CASE WHEN count(DISTINCT num_orders) > 1 THEN regr_slope(total_revenue, num_orders) END AS slope,
       avg(total_revenue) - slope * avg(num_orders) AS intercept,
       CASE WHEN slope IS NOT NULL AND count(DISTINCT total_revenue) > 1 THEN corr(total_revenue, num_orders) END AS r
FROM monthly_frame
GROUP BY dimension, series
