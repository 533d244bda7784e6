SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
FROM {parsed_lines}
WHERE NOT is_skipped AND reason IS NULL
