-- uses: clean_orders, enrich_orders
SELECT row_no,
       count(store_id) OVER (PARTITION BY store_id) / greatest(count(store_id) OVER (), 1) AS store_id_freq,
       count(top_category) OVER (PARTITION BY top_category) / greatest(count(top_category) OVER (), 1) AS top_category_freq,
       count(top_location) OVER (PARTITION BY top_location) / greatest(count(top_location) OVER (), 1) AS top_location_freq,
       count(top_region) OVER (PARTITION BY top_region) / greatest(count(top_region) OVER (), 1) AS top_region_freq
FROM clean_orders JOIN enrich_orders USING (row_no)
