-- uses: clean_order_items
WITH months AS (
    SELECT sku, date_trunc('month', order_date)::DATE AS period, count(*) AS units,
           coalesce(sum(line_amount::DECIMAL(28, 4)), 0)::DOUBLE AS revenue
    FROM clean_order_items WHERE sku IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
), steps AS (
    SELECT sku, min(period) AS first_month, (SELECT max(period) FROM months) AS end_month,
           unnest([1, 2, 3, 4, 5, 6]) AS step
    FROM months
    GROUP BY sku
)
SELECT s.sku, (end_month + to_months(step))::DATE AS period,
       coalesce(units, 0) AS predicted_units, coalesce(revenue, 0) AS predicted_revenue
FROM steps s LEFT JOIN months m ON m.sku = s.sku AND m.period =
    CASE WHEN date_diff('month', first_month, end_month) + 1 < 12 THEN end_month ELSE end_month + to_months(step - 12) END
