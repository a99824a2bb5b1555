-- uses: clean_orders, ingest_order_csv
WITH fates AS (
    SELECT file_name, line_amount,
           CASE WHEN rejected THEN 'rejected'
                WHEN EXISTS (FROM clean_orders o WHERE o.order_id IS NOT DISTINCT FROM d.order_id)
                     OR file_name > min(file_name) OVER same_order THEN 'known'
                WHEN row_number() OVER same_order = 1 THEN 'inserted'
                ELSE 'repeated' END AS fate
    FROM ingest_order_csv d
    WINDOW same_order AS (PARTITION BY rejected, order_id ORDER BY file_name, row_no)
)
SELECT file_name, count(fate) AS record_rows,
       count(*) FILTER (fate = 'rejected') AS rejected_rows,
       count(*) FILTER (fate = 'known') AS known_rows,
       count(*) FILTER (fate = 'inserted') AS inserted_rows,
       count(*) FILTER (fate = 'repeated') AS repeated_rows,
       coalesce(sum(line_amount::DECIMAL(28, 4)) FILTER (fate = 'inserted'), 0)::DOUBLE AS inserted_revenue,
       ((SELECT count(*) FROM clean_orders)
        + sum(count(*) FILTER (fate = 'inserted')) OVER (ORDER BY file_name))::BIGINT AS stored_orders
FROM (SELECT DISTINCT file_name FROM order_csv_lines) LEFT JOIN fates USING (file_name)
GROUP BY file_name
