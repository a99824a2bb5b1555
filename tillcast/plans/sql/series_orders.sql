-- Every cleaned order once per series that it belongs to.
-- uses: clean_orders
SELECT * FROM (
    SELECT unnest(['total', 'channel', 'region', 'store']) AS dimension,
           unnest(['ALL', channel, region, store_id]) AS series, *
    FROM clean_orders
)
WHERE series IS NOT NULL
