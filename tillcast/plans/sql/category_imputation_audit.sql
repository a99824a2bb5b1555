-- uses: category_fill_steps
WITH counts AS (
    SELECT count(*) AS n, count(raw_category) AS a, count(after_sku) AS b, count(after_subcategory) AS c,
           count(after_text) AS d
    FROM category_fill_steps
)
SELECT unnest(['before', 'after_sku', 'after_subcategory', 'after_text']) AS step,
       unnest([n - a, n - b, n - c, n - d]) AS missing_rows,
       unnest([0, b - a, c - b, d - c]) AS filled_rows
FROM counts
