-- The features that describe the basket of every cleaned order, with gaps as 0.
-- uses: clean_orders
SELECT row_no,
       coalesce(o.total_items_net, 0)::DOUBLE AS total_items_net,
       coalesce(avg_amount_per_item, 0) AS avg_amount_per_item,
       CASE WHEN isfinite(department_women_amount) THEN department_women_amount ELSE 0 END AS department_women_amount,
       CASE WHEN isfinite(department_men_amount) THEN department_men_amount ELSE 0 END AS department_men_amount,
       CASE WHEN isfinite(department_kids_amount) THEN department_kids_amount ELSE 0 END AS department_kids_amount,
       CASE WHEN isfinite(season1_group_amount) THEN season1_group_amount ELSE 0 END AS season1_group_amount,
       CASE WHEN isfinite(season2_group_amount) THEN season2_group_amount ELSE 0 END AS season2_group_amount,
       CASE WHEN isfinite(size_group_s_amount) THEN size_group_s_amount ELSE 0 END AS size_group_s_amount,
       CASE WHEN isfinite(size_group_m_amount) THEN size_group_m_amount ELSE 0 END AS size_group_m_amount,
       CASE WHEN isfinite(size_group_l_amount) THEN size_group_l_amount ELSE 0 END AS size_group_l_amount,
       CASE WHEN isfinite(size_group_kid_amount) THEN size_group_kid_amount ELSE 0 END AS size_group_kid_amount,
       coalesce(num_items_distinct, 0)::DOUBLE AS num_items_distinct,
       coalesce(clothing_items, 0)::DOUBLE AS clothing_items,
       coalesce(other_items, 0)::DOUBLE AS other_items,
       coalesce(total_bags, 0)::DOUBLE AS total_bags,
       coalesce(total_shipments, 0)::DOUBLE AS total_shipments
FROM clean_orders o JOIN raw_orders USING (row_no)
