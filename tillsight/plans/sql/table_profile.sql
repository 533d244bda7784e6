WITH counts AS (
    SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM invoice_lines
), layout (position, column_name, data_type) AS (
    VALUES
        (1, 'invoice_no', 'string'),
        (2, 'stock_code', 'string'),
        (3, 'description', 'string'),
        (4, 'quantity', 'bigint'),
        (5, 'invoice_date', 'timestamp_ntz'),
        (6, 'unit_price', 'decimal(18,3)'),
        (7, 'customer_id', 'bigint'),
        (8, 'country', 'string'),
        (9, 'received_at', 'timestamp_ntz')
)
SELECT column_name, position, data_type, n_rows, 9 AS n_columns, n_rows - filled AS n_nulls
FROM counts UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
JOIN layout USING (column_name)
