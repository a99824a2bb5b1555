-- What every list cell holds.
-- uses: delivery_fields
WITH cells AS (
    SELECT unnest([channel, store_id, region, items_id_list, 'Unknown', 'Online']) AS cell FROM raw_orders
    UNION SELECT unnest([channel, store_id, region, 'Unknown', 'Online']) FROM delivery_fields
), shapes AS (
    SELECT cell,
           regexp_full_match(
               regexp_replace(regexp_replace(cell, '''[^'']*''|"[^"]*"|[+-]?\d+', '0', 'g'), '[\t-\r\x{85}\pZ]', '', 'g'),
               '\[(0(,0)*)?\]'
           ) AS is_literal,
           CASE WHEN is_literal THEN list_transform(
               regexp_extract_all(cell, '''[^'']*''|"[^"]*"|[+-]?\d+'),
               lambda v: CASE WHEN v[1] IN ('''', '"') THEN v[2:-2] ELSE v END
           ) ELSE string_split(cell, ',') END AS written
    FROM cells
), tidied AS (
    SELECT *,
           list_filter(
               list_transform(written, lambda v: regexp_replace(v, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')),
               lambda v: v <> ''
           ) AS trimmed
    FROM shapes
)
SELECT cell,
       CASE WHEN is_literal THEN written ELSE trimmed END AS elements,
       nullif(CASE WHEN is_literal THEN array_to_string(trimmed, ', ')
                   ELSE regexp_replace(cell, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') END, '') AS label,
       list_contains(list_transform(trimmed, lambda v: lower(v)), 'online') AS names_online
FROM tidied
