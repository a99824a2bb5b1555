-- uses: clean_orders
SELECT row_no, feature, (dense_rank() OVER (ORDER BY feature) - 1)::INT AS feature_index
FROM (
    SELECT row_no, unnest(['channel_' || o.channel, 'region_' || o.region,
                           'top_department_' || top_department, 'top_size_group_' || top_size_group]) AS feature
    FROM clean_orders o JOIN raw_orders USING (row_no)
)
WHERE feature IS NOT NULL
