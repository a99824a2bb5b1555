-- uses: monthly_frame
WITH steps AS (
    SELECT dimension, series, count(*) AS n, max(period) AS last_period, unnest([1, 2, 3, 4, 5, 6]) AS step
    FROM monthly_frame
    GROUP BY dimension, series
), future AS (
    SELECT *, (last_period + to_months(step))::DATE AS period FROM steps
)
SELECT dimension, series, f.period, step, (n - 1 + step)::INT AS t,
       round(sin(2 * pi() * month(f.period) / 12), 12) + 0 AS month_sin,
       round(cos(2 * pi() * month(f.period) / 12), 12) + 0 AS month_cos,
       num_orders, avg_order_value
FROM future f JOIN monthly_frame m USING (dimension, series)
WHERE m.t = CASE WHEN n < 12 THEN n - 1 ELSE n - 13 + step END
