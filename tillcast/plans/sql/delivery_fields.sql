-- The order fields of every delivered record, as text.
WITH split AS (
    SELECT row_no, file_name,
           NOT regexp_full_match(',' || line_text, '(,("([^"]|"")*")?([^,"][^,]*)?)*') AS open_quote,
           list_transform(
               regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"[^,]*|[^,]*)', 1),
               lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
           ) AS fields,
           row_number() OVER (PARTITION BY file_name ORDER BY row_no) AS line
    FROM order_csv_lines
    WHERE line_text <> ''
), records AS (
    SELECT r.row_no, r.file_name, h.fields AS header,
           r.open_quote OR len(r.fields) > len(h.fields) AS rejected,
           CASE WHEN NOT rejected THEN list_transform(
               r.fields,
               lambda f: CASE WHEN f NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None') THEN f END
           ) END AS cells
    FROM split r JOIN split h ON h.file_name = r.file_name AND h.line = 1
    WHERE r.line > 1
)
SELECT row_no, file_name, rejected,
       cells[list_position(header, 'order_id')] AS order_id,
       cells[list_position(header, 'order_date')] AS order_date,
       cells[list_position(header, 'customer_phone')] AS customer_phone,
       cells[list_position(header, 'line_amount')] AS line_amount,
       cells[list_position(header, 'channel')] AS channel,
       cells[list_position(header, 'store_id')] AS store_id,
       cells[list_position(header, 'region')] AS region,
       cells[list_position(header, 'items_id_list')] AS items_id_list,
       cells[coalesce(list_position(header, 'total_items_net'), list_position(header, 'total_items'),
                      list_position(header, 'items_qty'), list_position(header, 'quantity'))] AS total_items_net
FROM records
