SELECT
    * EXCLUDE (received_at),
    year(invoice_date)::INTEGER AS year,
    month(invoice_date)::INTEGER AS month,
    day(invoice_date)::INTEGER AS day,
    (isodow(invoice_date) - 1)::INTEGER AS day_of_week,
    hour(invoice_date)::INTEGER AS hour,
    (quantity::DECIMAL(19, 0) * unit_price)::DECIMAL(38, 3) AS total_price,
    starts_with(invoice_no, 'C')::INTEGER AS is_return
FROM invoice_lines
WHERE COLUMNS(*) IS NOT NULL AND quantity > 0 AND unit_price > 0
