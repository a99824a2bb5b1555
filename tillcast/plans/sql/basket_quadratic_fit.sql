-- uses: ordinary_baskets
WITH bent AS (
    SELECT *, x * x - x * regr_slope(x * x, x) OVER (PARTITION BY channel) AS bend,
           count(DISTINCT x) OVER (PARTITION BY channel) AS sizes
    FROM ordinary_baskets
), curved AS (
    SELECT *, regr_slope(y, CASE WHEN sizes > 2 THEN bend END) OVER (PARTITION BY channel) AS curvature FROM bent
)
SELECT channel, count(*) AS n, regr_intercept(y - curvature * x * x, x) AS intercept,
       regr_slope(y - curvature * x * x, x) AS coef_x, max(curvature) AS coef_x2
FROM curved
GROUP BY channel
