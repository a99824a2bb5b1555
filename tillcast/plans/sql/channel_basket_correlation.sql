-- The rank correlation of basket size and order value per channel, without its p-value.
-- uses: ordinary_baskets
WITH ranks AS (
    SELECT dimension, series,
           rank() OVER (PARTITION BY dimension, series ORDER BY x)
               + (count(*) OVER (PARTITION BY dimension, series, x) - 1) / 2 AS x_rank,
           rank() OVER (PARTITION BY dimension, series ORDER BY y)
               + (count(*) OVER (PARTITION BY dimension, series, y) - 1) / 2 AS y_rank
    FROM (SELECT unnest(['total', 'channel']) AS dimension, unnest(['ALL', channel]) AS series, x, y FROM ordinary_baskets)
)
SELECT dimension, series, count(*) AS n,
       CASE WHEN isfinite(corr(x_rank, y_rank)) THEN round(corr(x_rank, y_rank), 3) END AS rho
FROM ranks
GROUP BY dimension, series
HAVING n > 5
