-- uses: revenue_fences
SELECT dimension, series, period, total_revenue, CASE WHEN ticks < low THEN 'low' ELSE 'high' END AS side,
       CASE WHEN ticks < low THEN low ELSE high END / 10000 AS fence
FROM revenue_fences
WHERE ticks < low OR ticks > high
