-- The company's monthly mean of every feature, with shares and flags taken from the training orders alone.
-- uses: training_orders, order_feature_frame, one_hot_orders, clean_orders, enrich_orders
WITH labels AS (
    UNPIVOT (SELECT row_no, store_id, top_category, top_location, top_region
             FROM clean_orders JOIN enrich_orders USING (row_no))
    ON COLUMNS(* EXCLUDE row_no) INTO NAME attribute VALUE label
), shares AS (
    SELECT attribute, label, count(*) / sum(count(*)) OVER (PARTITION BY attribute) AS share
    FROM labels JOIN training_orders USING (row_no)
    GROUP BY attribute, label
), cells AS (
    SELECT row_no, feature, value
    FROM (UNPIVOT order_feature_frame ON COLUMNS(* EXCLUDE (row_no, order_date, line_amount)) INTO NAME feature VALUE value)
    WHERE NOT ends_with(feature, '_freq') AND feature <> 'avg_amount_per_item'
    UNION ALL
    SELECT row_no, attribute || '_freq', share FROM labels JOIN shares USING (attribute, label)
    UNION ALL
    SELECT row_no, feature, 1 FROM one_hot_orders
    WHERE feature IN (SELECT feature FROM one_hot_orders JOIN training_orders USING (row_no))
), dated AS (
    SELECT row_no, date_trunc('month', order_date)::DATE AS period, count(*) OVER (PARTITION BY period) AS orders
    FROM clean_orders
    WHERE order_date IS NOT NULL
)
SELECT period, feature, sum(value / orders) AS mean FROM cells JOIN dated USING (row_no) GROUP BY period, feature
