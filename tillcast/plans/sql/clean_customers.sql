SELECT * REPLACE (
       coalesce(orders_in_3m, 0) AS orders_in_3m,
       coalesce(orders_in_6m, 0) AS orders_in_6m,
       coalesce(num_returns, 0) AS num_returns,
       CASE WHEN isfinite(spend_in_3m) THEN spend_in_3m ELSE 0 END AS spend_in_3m,
       CASE WHEN isfinite(spend_in_6m) THEN spend_in_6m ELSE 0 END AS spend_in_6m,
       CASE WHEN isfinite(avg_discount) THEN avg_discount ELSE 0 END AS avg_discount)
FROM raw_customers
WHERE row_no IN (SELECT min(row_no) FROM raw_customers GROUP BY customer_id)
