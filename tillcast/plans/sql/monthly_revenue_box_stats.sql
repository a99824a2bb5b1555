-- uses: revenue_fences
SELECT dimension, series, count(*)::INT AS n_months,
       min(t1) / 10000 AS q1, median(ticks) / 10000 AS median, min(t3) / 10000 AS q3,
       least(min(t1), min(ticks) FILTER (ticks >= low)) / 10000 AS whisker_low,
       greatest(min(t3), max(ticks) FILTER (ticks <= high)) / 10000 AS whisker_high,
       (count(*) FILTER (ticks < low OR ticks > high))::INT AS outlier_count,
       (row_number() OVER (PARTITION BY dimension ORDER BY median(ticks), series))::INT AS median_rank
FROM revenue_fences
GROUP BY dimension, series
