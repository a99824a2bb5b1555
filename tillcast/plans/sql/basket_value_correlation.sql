-- The rank correlation of trimmed basket size and order value, without its p-value.
-- uses: trimmed_baskets
WITH ranks AS (
    SELECT rank() OVER (ORDER BY total_items_net)
               + (count(*) OVER (PARTITION BY total_items_net) - 1) / 2 AS x,
           rank() OVER (ORDER BY line_amount)
               + (count(*) OVER (PARTITION BY line_amount) - 1) / 2 AS y
    FROM trimmed_baskets
    WHERE line_amount IS NOT NULL
)
SELECT count(*) AS n, (SELECT max(cutoff) FROM trimmed_baskets) AS cutoff,
       CASE WHEN n > 5 AND isfinite(corr(x, y)) THEN round(corr(x, y), 3) END AS rho
FROM ranks
