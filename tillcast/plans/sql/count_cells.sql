-- What every count text means.
-- uses: delivery_fields
SELECT cell,
       regexp_replace(cell, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS trimmed,
       TRY_CAST(regexp_extract(trimmed, '^([+-]?\d+)(\.0*)?$', 1) AS BIGINT) AS number
FROM (SELECT total_items_net AS cell FROM raw_orders UNION SELECT total_items_net FROM delivery_fields)
