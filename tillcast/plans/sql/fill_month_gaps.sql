-- uses: monthly_frame
WITH spine AS (
    SELECT dimension, series, unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH))::DATE AS period
    FROM monthly_frame
    GROUP BY dimension, series
)
SELECT s.dimension, s.series, s.period, total_revenue, m.period < s.period AS is_filled
FROM spine s ASOF JOIN monthly_frame m ON m.dimension = s.dimension AND m.series = s.series AND s.period >= m.period
