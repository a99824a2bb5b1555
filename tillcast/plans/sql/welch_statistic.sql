-- Welch's test without its p-value.
-- uses: online_samples
WITH moments AS (
    SELECT count(*) FILTER (online) AS n_online, count(*) FILTER (NOT online) AS n_other,
           avg(amount) FILTER (online) AS mean_online, avg(amount) FILTER (NOT online) AS mean_other,
           CASE WHEN n_online > 5 THEN var_samp(amount) FILTER (online) / n_online END AS a,
           CASE WHEN n_other > 5 THEN var_samp(amount) FILTER (NOT online) / n_other END AS b
    FROM online_samples
)
SELECT n_online, n_other, mean_online, mean_other,
       (mean_online - mean_other) / sqrt(nullif(a + b, 0)) AS statistic,
       nullif(a + b, 0) ** 2 / (a * a / (n_online - 1) + b * b / (n_other - 1)) AS df
FROM moments
