-- The Mann-Whitney test without its p-value.
-- uses: online_samples
WITH ranks AS (
    SELECT online, (count(*) OVER (PARTITION BY amount))::DOUBLE AS ties, rank() OVER (ORDER BY amount) AS lowest
    FROM online_samples
), sums AS (
    SELECT count(*) FILTER (online) AS a, count(*) FILTER (NOT online) AS b, count(*)::DOUBLE AS n,
           sum(lowest + (ties - 1) / 2) FILTER (online) AS rank_sum,
           CASE WHEN max(ties) < n THEN sum(ties * ties - 1) END AS tied
    FROM ranks
)
SELECT a AS n_online, b AS n_other,
       CASE WHEN least(a, b) > 5 THEN rank_sum - a * (a + 1) / 2 END AS statistic,
       (abs(statistic - a * b / 2) - 0.5) / sqrt(a * b / 12 * (n + 1 - tied / (n * (n - 1)))) AS z
FROM sums
