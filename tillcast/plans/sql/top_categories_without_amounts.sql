-- uses: clean_order_items, allocated_category_revenue
WITH ranked AS (
    SELECT 'revenue_allocated' AS measure, category, revenue AS value, revenue_rank AS category_rank
    FROM allocated_category_revenue
    UNION ALL
    SELECT 'units', category, count(*), (row_number() OVER (ORDER BY count(*) DESC, category))::INT
    FROM clean_order_items
    WHERE category IS NOT NULL
    GROUP BY category
), months AS (
    SELECT category, strftime(order_date, '%Y-%m') AS year_month, count(*) AS units
    FROM clean_order_items
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT measure, r.category, value, category_rank,
       coalesce(list(year_month ORDER BY year_month) FILTER (units > 0), []) AS trend_months,
       coalesce(list(units ORDER BY year_month) FILTER (units > 0), []) AS trend_units
FROM ranked r LEFT JOIN months m ON m.category = r.category AND category_rank <= 5
WHERE category_rank <= 10
GROUP BY ALL
