-- uses: clean_orders
SELECT row_no, year(order_date)::INT AS year, month AS month_num, monthname(order_date) AS month_name,
       (isodow(order_date) - 1)::INT AS dow, (dayofweek(order_date) + 1)::INT AS weekday_num,
       coalesce(isodow(order_date) >= 6, false)::INT AS is_wend
FROM clean_orders
