-- uses: ordinary_baskets
SELECT channel, count(*) AS n,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope
FROM ordinary_baskets
GROUP BY channel
