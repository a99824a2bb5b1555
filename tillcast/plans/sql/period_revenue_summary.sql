-- uses: monthly_frame
SELECT dimension, series, count(*)::INT AS n_months, avg(total_revenue) AS mean_revenue,
       stddev_samp(total_revenue) AS std_revenue, min(total_revenue) AS min_revenue,
       quantile_cont(total_revenue, 0.25) AS q1, median(total_revenue) AS median,
       quantile_cont(total_revenue, 0.75) AS q3, max(total_revenue) AS max_revenue
FROM monthly_frame
WHERE period BETWEEN DATE '2023-08-01' AND DATE '2024-01-01'
GROUP BY ALL
