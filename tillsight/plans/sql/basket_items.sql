SELECT DISTINCT invoice_no, stock_code FROM {clean_sales}
