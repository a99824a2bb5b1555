-- uses: normalised_orders
SELECT * EXCLUDE is_online
FROM normalised_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY origin = 'delivered', row_no) = 1
