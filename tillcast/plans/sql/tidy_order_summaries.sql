-- Every raw order's summary columns without blanks and repeats; no row if all three are empty.
-- uses: listed_categories
WITH texts AS (
    SELECT row_no, unnest(['category', 'region', 'location']) AS kind,
           string_split(
               unnest([coalesce(top_category, found), top_region, coalesce(top_location, 'Unknown')]), ','
           ) AS pieces
    FROM raw_orders LEFT JOIN listed_categories USING (row_no)
), firsts AS (
    SELECT row_no, kind, regexp_replace(written, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS piece,
           min(place) AS place
    FROM (SELECT row_no, kind, unnest(pieces) AS written, generate_subscripts(pieces, 1) AS place FROM texts)
    GROUP BY ALL
)
SELECT row_no,
       string_agg(piece, ', ' ORDER BY place) FILTER (kind = 'category') AS top_category,
       string_agg(piece, ', ' ORDER BY place) FILTER (kind = 'region') AS top_region,
       string_agg(piece, ', ' ORDER BY place) FILTER (kind = 'location') AS top_location
FROM firsts
WHERE piece <> ''
GROUP BY row_no
