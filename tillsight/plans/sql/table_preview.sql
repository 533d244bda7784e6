SELECT *
FROM invoice_lines
ORDER BY
    received_at, invoice_no, stock_code, description, quantity, invoice_date, unit_price,
    customer_id, country
LIMIT 5
