-- For every raw order without a category, the categories of its listed articles.
-- uses: list_cells, item_category_lookup
WITH listed AS (
    SELECT row_no, unnest(elements) AS item_id, generate_subscripts(elements, 1) AS place
    FROM raw_orders JOIN list_cells ON cell = items_id_list
)
SELECT row_no, count(place)::INT AS listed_items, count(category)::INT AS matched_items,
       string_agg(category, ',' ORDER BY place) AS found
FROM raw_orders LEFT JOIN listed USING (row_no) LEFT JOIN item_category_lookup USING (item_id)
WHERE top_category IS NULL
GROUP BY row_no
