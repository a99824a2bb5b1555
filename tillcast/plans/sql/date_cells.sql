-- What every date text means.
-- uses: delivery_fields
WITH cells AS (
    SELECT order_date AS cell FROM raw_orders
    UNION SELECT order_date FROM raw_order_items
    UNION SELECT order_date FROM delivery_fields
)
SELECT cell,
       regexp_replace(cell, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS trimmed,
       CASE WHEN regexp_full_match(trimmed, '\d{13}') THEN epoch_ms(TRY_CAST(trimmed AS BIGINT))
            WHEN regexp_full_match(trimmed, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                 AND trimmed NOT LIKE '0000%' THEN TRY_CAST(trimmed AS TIMESTAMP)
       END AS moment
FROM cells
