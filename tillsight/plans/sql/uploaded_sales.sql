SELECT *, quantity::DECIMAL(19, 0) * unit_price AS total_price
FROM invoice_lines
WHERE COLUMNS(*) IS NOT NULL
    AND quantity > 0 AND unit_price > 0 AND NOT starts_with(invoice_no, 'C')
