-- Every raw line's category before and after each fill step.
-- uses: sku_category_modes, category_from_text
WITH by_sku AS (
    SELECT row_no, subcategory, i.category AS raw_category, coalesce(i.category, m.category) AS after_sku
    FROM raw_order_items i LEFT JOIN sku_category_modes m USING (sku)
), modes AS (
    SELECT subcategory, after_sku AS category
    FROM by_sku
    WHERE after_sku IS NOT NULL
    GROUP BY subcategory, after_sku
    QUALIFY row_number() OVER (PARTITION BY subcategory ORDER BY count(*) DESC, after_sku) = 1
)
SELECT row_no, raw_category, after_sku,
       coalesce(after_sku, m.category) AS after_subcategory,
       coalesce(after_sku, m.category, t.category) AS after_text
FROM by_sku LEFT JOIN modes m USING (subcategory) LEFT JOIN category_from_text t USING (subcategory)
