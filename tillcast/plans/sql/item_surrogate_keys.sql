SELECT row_no, store_id, sku, dense_rank() OVER (ORDER BY first_seen) AS store_sku_sk
FROM (SELECT row_no, store_id, sku, min(row_no) OVER (PARTITION BY store_id, sku) AS first_seen FROM raw_order_items)
