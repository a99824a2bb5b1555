-- The Kruskal-Wallis test of calendar months without its p-value.
-- uses: series_orders
WITH ranks AS (
    SELECT dimension, series, month,
           (count(*) OVER (PARTITION BY dimension, series, line_amount))::DOUBLE AS ties,
           rank() OVER (PARTITION BY dimension, series ORDER BY line_amount) AS lowest
    FROM series_orders
    WHERE order_date IS NOT NULL AND line_amount IS NOT NULL
), months AS (
    SELECT dimension, series, count(*) AS orders, sum(lowest + (ties - 1) / 2) AS rank_sum,
           sum(ties * ties - 1) AS tied, max(ties) AS most_ties
    FROM ranks
    GROUP BY dimension, series, month
)
SELECT dimension, series, sum(orders)::BIGINT AS n, count(*)::INT AS month_count,
       CASE WHEN month_count > 1 AND max(most_ties) < n
            THEN (12 / (n * (n + 1)) * sum(rank_sum ** 2 / orders) - 3 * (n + 1)) / (1 - sum(tied) / (n ** 3 - n))
       END AS statistic
FROM months
GROUP BY dimension, series
