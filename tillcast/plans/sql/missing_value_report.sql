WITH counts AS (
    (UNPIVOT (
        SELECT 'raw_orders' AS table_name, count(*) AS total_rows,
               count(CASE WHEN typeof(COLUMNS(* EXCLUDE row_no)) <> 'DOUBLE'
                            OR isfinite(TRY_CAST(COLUMNS(* EXCLUDE row_no) AS DOUBLE)) THEN COLUMNS(* EXCLUDE row_no) END)
        FROM raw_orders
    ) ON COLUMNS(* EXCLUDE (table_name, total_rows)) INTO NAME column_name VALUE filled)
    UNION ALL
    (UNPIVOT (
        SELECT 'raw_order_items' AS table_name, count(*) AS total_rows,
               count(CASE WHEN typeof(COLUMNS(* EXCLUDE row_no)) <> 'DOUBLE'
                            OR isfinite(TRY_CAST(COLUMNS(* EXCLUDE row_no) AS DOUBLE)) THEN COLUMNS(* EXCLUDE row_no) END)
        FROM raw_order_items
    ) ON COLUMNS(* EXCLUDE (table_name, total_rows)) INTO NAME column_name VALUE filled)
    UNION ALL
    (UNPIVOT (
        SELECT 'raw_customers' AS table_name, count(*) AS total_rows,
               count(CASE WHEN typeof(COLUMNS(* EXCLUDE row_no)) <> 'DOUBLE'
                            OR isfinite(TRY_CAST(COLUMNS(* EXCLUDE row_no) AS DOUBLE)) THEN COLUMNS(* EXCLUDE row_no) END)
        FROM raw_customers
    ) ON COLUMNS(* EXCLUDE (table_name, total_rows)) INTO NAME column_name VALUE filled)
)
SELECT table_name, column_name, total_rows, total_rows - filled AS missing_count,
       round_even(missing_count / nullif(total_rows, 0) * 100 * 10, 0) / 10 AS missing_pct
FROM counts
