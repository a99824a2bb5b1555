-- uses: fill_month_gaps
WITH centred AS (
    SELECT dimension, series, period, total_revenue - avg(total_revenue) OVER whole AS x,
           CASE WHEN count(DISTINCT total_revenue) OVER whole > 1
                THEN var_pop(total_revenue) OVER whole * count(*) OVER whole END AS squares
    FROM fill_month_gaps
    WINDOW whole AS (PARTITION BY dimension, series)
)
SELECT dimension, series, date_diff('month', earlier.period, later.period)::INT AS lag_months,
       sum(earlier.x * later.x) / max(later.squares) AS acf
FROM centred later JOIN centred earlier USING (dimension, series)
WHERE lag_months BETWEEN 0 AND 24
GROUP BY ALL
