SELECT * REPLACE (abs(quantity) AS quantity)
FROM invoice_lines
WHERE COLUMNS(*) IS NOT NULL AND starts_with(invoice_no, 'C') AND unit_price > 0 AND quantity <> 0
