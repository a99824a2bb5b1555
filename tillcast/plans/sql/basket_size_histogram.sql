-- uses: trimmed_baskets
SELECT bins.channel, basket_size, count(total_items_net) AS order_count, bins.cutoff
FROM (
    SELECT channel, cutoff, unnest(range(cutoff + 1)) AS basket_size
    FROM (SELECT DISTINCT channel, cutoff FROM trimmed_baskets WHERE channel IS NOT NULL)
) bins
LEFT JOIN trimmed_baskets t ON t.channel = bins.channel AND total_items_net = basket_size
GROUP BY ALL
