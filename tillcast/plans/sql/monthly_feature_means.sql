-- uses: series_orders, basket_features
SELECT dimension, series, date_trunc('month', order_date)::DATE AS period,
       coalesce(sum(line_amount::DECIMAL(28, 4)), 0)::DOUBLE AS total_revenue,
       avg(b.avg_amount_per_item) AS avg_amount_per_item,
       avg(b.total_items_net) AS total_items_net,
       avg(b.department_women_amount) AS department_women_amount,
       avg(b.num_items_distinct) AS num_items_distinct,
       avg(b.season2_group_amount) AS season2_group_amount,
       avg(b.size_group_s_amount) AS size_group_s_amount,
       avg(b.season1_group_amount) AS season1_group_amount,
       avg(b.department_men_amount) AS department_men_amount,
       avg(b.clothing_items) AS clothing_items,
       avg(b.size_group_l_amount) AS size_group_l_amount
FROM series_orders JOIN basket_features b USING (row_no)
WHERE order_date IS NOT NULL
GROUP BY ALL
