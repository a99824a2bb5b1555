-- The raw lines that are undated or dated before July 2025.
-- uses: date_cells
SELECT i.*
FROM raw_order_items i LEFT JOIN date_cells ON cell = i.order_date
WHERE moment IS NULL OR moment < DATE '2025-07-01'
