SELECT * REPLACE (
    if(invoice_no IN ('', 'NA', 'N/A', 'null', 'NaN'), NULL, invoice_no) AS invoice_no,
    if(stock_code IN ('', 'NA', 'N/A', 'null', 'NaN'), NULL, stock_code) AS stock_code,
    if(description IN ('', 'NA', 'N/A', 'null', 'NaN'), NULL, description) AS description,
    if(country IN ('', 'NA', 'N/A', 'null', 'NaN'), NULL, country) AS country
)
FROM {clean_sales}
