-- uses: list_cells
SELECT row_no, order_id,
       coalesce(lower(regexp_replace(is_online, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'))
                IN ('true', '1', 'y', 'yes', 't'), false) AS flag_online,
       coalesce(names_online, false) AS channel_online,
       CASE WHEN flag_online OR channel_online THEN 'Online' ELSE store_id END AS store_id,
       CASE WHEN flag_online OR channel_online OR region IS NULL THEN 'Online' ELSE region END AS region
FROM raw_orders LEFT JOIN list_cells ON cell = channel
