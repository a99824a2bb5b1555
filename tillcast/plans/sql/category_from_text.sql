WITH spaced AS (
    SELECT DISTINCT subcategory,
           ' ' || trim(regexp_replace(split_part(subcategory, ',', 1), '[\t-\r\x{85}\pZ]+', ' ', 'g')) AS words
    FROM raw_order_items
    WHERE subcategory IS NOT NULL
), stripped AS (
    SELECT subcategory,
           nullif(trim(regexp_replace(
               words,
               '(?i)( (white|black|beige|turquoise|turqoise|blue|red|green|pink|yellow|orange|purple|grey|gray|brown|navy'
               || '|gold|silver|cream|multi|khaki|burgundy'
               || '|xs|s|m|l|xl|xxl|xxxl|one-size|onesize|\d+|\d+[x×]\d+|\d+(\.\d+)?(ml|l|cm|mm|kg|g)))*$',
               ''
           )), '') AS name
    FROM spaced
)
SELECT subcategory,
       array_to_string(list_transform(string_split(name, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS category
FROM stripped
